"""Scratch space in the shared directory for intermediate tables that are about as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from watchfloor import session
from watchfloor.session import Materializer

# Once a step's result is written to the shared directory, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Wrap :func:`watchfloor.session.scratch_tables` to also delete each step's shuffle files as soon as it finishes.

    Results needed after the context exits must be persisted separately with :func:`watchfloor.session.stage`.
    """
    with session.scratch_tables(spark) as materialize, session.defaults(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield materialize
