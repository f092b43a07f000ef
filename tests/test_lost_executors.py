"""Tests that jobs return the same results after losing shuffle files, as happens on executor loss."""

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings
from watchfloor.analytics import duckdb_sql as analytics_sql
from watchfloor.analytics import queries as analytics
from watchfloor.feed import duckdb_sql as feed_sql
from watchfloor.feed import queries as feed


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            analytics.account_signal_history,
            analytics_sql.ACCOUNT_SIGNAL_HISTORY,
            id="positions",
        ),
        pytest.param(
            analytics.signals_before_incident,
            analytics_sql.SIGNALS_BEFORE_INCIDENT,
            id="running totals",
        ),
        pytest.param(
            feed.feed_verdict_build, feed_sql.FEED_VERDICT_BUILD, id="consecutive ids"
        ),
        pytest.param(
            feed.infrastructure_clusters,
            feed_sql.INFRASTRUCTURE_CLUSTERS,
            id="components",
        ),
    ],
)
def test_results_match_sql_after_shuffle_file_loss(
    spark, awkward_tables, losses, query, sql
):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)
    assert losses
