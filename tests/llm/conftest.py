import os

import pytest
from hypothesis import settings

from tests import support

# Disable the deadline: the first example triggers lazy imports, so it would only measure import time.
settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=200
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three partitions to limit Python task overhead while still exercising partition boundaries."""
    if "spark" not in request.fixturenames:
        yield
        return
    partition_conf = dict.fromkeys(
        ["spark.sql.shuffle.partitions", "spark.sql.leafNodeDefaultParallelism"], "3"
    )
    with support.settings(request.getfixturevalue("spark"), partition_conf):
        yield
