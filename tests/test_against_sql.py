"""Check every query with an exactly defined result against its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, public_queries, settings
from watchfloor.runbook.job import NoSoundRules
from watchfloor.runbook.review import NoApprovedRules

PACKAGES = (
    "feed",
    "foundation",
    "governance",
    "tools",
    "plans",
    "runbook",
    "triage",
    "cases",
    "analytics",
    "learning",
)

# These jobs are expected to raise when the input tables yield no rules.
EXPECTED_ERRORS = {
    "rule_screening": NoSoundRules,
    "closed_loop_accuracy": NoSoundRules,
    "triage_backlog": NoApprovedRules,
    "triage_batch": NoApprovedRules,
    "triage_evidence_export": NoApprovedRules,
    "triage_resume": NoApprovedRules,
    "triage_schedule": NoApprovedRules,
}


def discover_reference_queries():
    for package in PACKAGES:
        statements = vars(importlib.import_module(f"watchfloor.{package}.duckdb_sql"))
        for query in public_queries(
            importlib.import_module(f"watchfloor.{package}.queries")
        ):
            if query.__name__.upper() in statements:
                yield query.__name__, (query, statements[query.__name__.upper()])


REFERENCE_QUERIES = dict(discover_reference_queries())

pytestmark = pytest.mark.parametrize("name", REFERENCE_QUERIES)


def compare_selected(request, spark, data_dir):
    """Run the comparison for each selected test that uses the calling fixture and return futures by query name.

    Comparisons run concurrently because small Spark jobs spend most of their time waiting.
    """

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, *REFERENCE_QUERIES[name]) for name in names}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_tables):
    return compare_selected(request, spark, sample_tables)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_tables):
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return compare_selected(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    return compare_selected(request, spark, empty_tables)


def test_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


def test_edge_case_tables_with_shuffle_joins_in_non_utc_time_zone(
    on_awkward_tables, name
):
    on_awkward_tables[name].result()


def test_empty_tables(on_empty_tables, name):
    with (
        pytest.raises(EXPECTED_ERRORS[name])
        if name in EXPECTED_ERRORS
        else nullcontext()
    ):
        on_empty_tables[name].result()
