from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    at,
    index_by_key,
    connect_duckdb,
    settings,
    table,
    make_tables,
)
from watchfloor import Warehouse
from watchfloor.analytics import queries, timelines
from watchfloor.analytics.duckdb_sql import EXACT_INDICATOR_REACH
from watchfloor.analytics.exposure import (
    compute_campaign_reach,
    estimate_indicator_reach,
)

TICK = timedelta(microseconds=1)


def test_signal_window_excludes_start_and_includes_end(spark):
    times = [at(1), at(1) + TICK, at(2), at(2), at(2) + TICK]
    values = [1.0, 0.8, float("inf"), 0.79, 1.0]
    signals = [
        (f"S{n}", "A", "t", value, 1.0, time)
        for n, (time, value) in enumerate(zip(times, values))
    ]
    incidents = [
        {"incident_id": key, "account_id": account, "created_at": time}
        for key, account, time in (
            ("edge", "A", at(2)),
            ("later", "A", at(9)),
            ("nobody", None, at(2)),
        )
    ]
    result_df = timelines.count_preceding_signals(
        table(spark, "incidents", *incidents),
        table(spark, "risk_signals", *signals * 2),
        24,
    )
    assert index_by_key(
        result_df, "incident_id", "signals", "strong_signals", "last_signal_at"
    ) == {
        "edge": (3, 1, at(2)),
        "later": (0, 0, None),
        "nobody": (0, 0, None),
    }


def test_follow_up_window_includes_both_bounds(spark):
    recommendation_times = {
        "same": at(8),
        "after": at(8) + TICK,
        "last": at(1),
        "early": at(1) - TICK,
        "floor": at(8) - 999_999 * TICK,
    }
    recommendations = [
        {
            "recommendation_id": key,
            "account_id": "A",
            "recommended_play": "p",
            "recommended_at": time,
        }
        for key, time in {**recommendation_times, "never": None}.items()
    ]
    actions = [
        {"action_id": key, "account_id": "A", "action_type": play, "taken_at": at(8)}
        for key, play in ("2p", "1p", "0q")
    ]
    result_df = timelines.find_follow_up_actions(
        table(spark, "triage_recommendations", *recommendations),
        table(spark, "account_actions", *actions),
        168,
    )
    assert index_by_key(
        result_df, "recommendation_id", "followed", "action_id", "delay_seconds"
    ) == {
        "same": (True, "1", 0),
        "floor": (True, "1", 0),
        "last": (True, "1", 168 * 3600),
        **dict.fromkeys(["after", "early", "never"], (False, None, None)),
    }


def test_shared_indicator_counts_toward_every_campaign(spark):
    campaigns = [{"campaign_id": f"C{n}"} for n in range(1000)]
    indicators = [
        {"indicator_value": "shared", **campaign} for campaign in campaigns[1:]
    ] * 2
    indicators.append({"indicator_value": "own", "campaign_id": "C1"})
    incidents = [
        {"indicator_value": value, "account_id": account}
        for value in ("shared", "own")
        for account in ("A", value)
    ]
    reach_df = compute_campaign_reach(
        make_tables(
            spark, campaigns=campaigns, indicators=indicators, incidents=incidents
        )
    )
    expected = {
        **{f"C{n}": (1, 2, 2) for n in range(1000)},
        "C0": (0, 0, 0),
        "C1": (2, 4, 3),
    }
    assert (
        index_by_key(
            reach_df, "campaign_id", "indicator_values", "incidents", "accounts"
        )
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_estimated_reach_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir).sql(EXACT_INDICATOR_REACH).fetchall()
    }
    estimates = queries.indicator_reach_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact) and {row[:3] for row in estimates} == set(exact)
    assert all(
        abs(row.approx_accounts - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]])
        for row in estimates
    )


def test_estimated_reach_deduplicates_accounts_across_months(spark):
    incidents_df = spark.range(150_000).selectExpr(
        "'hot' AS indicator_value",
        "string(id DIV 3) AS account_id",
        "timestamp_seconds(id % 3 * 3000000) AS created_at",
    )
    estimates = estimate_indicator_reach(incidents_df).collect()
    assert len(estimates) == 4 and all(
        row.approx_accounts == pytest.approx(50_000, rel=0.03) for row in estimates
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = defaultdict(list)
    for signal in {
        row.signal_id: row
        for row in Warehouse.reading(spark, data_dir)["risk_signals"].collect()
    }.values():
        if signal.signal_value is not None and abs(signal.signal_value) < float("inf"):
            values[signal.signal_type].append(signal.signal_value)
    with settings(spark, LARGE_DATA_CONF):
        estimates = queries.signal_quantiles_approx(spark, data_dir).collect()
    assert {row.signal_type: row.signals for row in estimates} == {
        key: len(group) for key, group in values.items()
    }
    for signal_type, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(values[signal_type]), 1)
                if value == estimate
            ]
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
