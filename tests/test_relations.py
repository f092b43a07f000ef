import pytest

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    settings,
    max_shuffle_rows,
    make_tables,
)
from watchfloor.analytics.relations import (
    Measure,
    join_tables,
    join_child_aggregates,
    summarise,
)


def test_joins_through_intermediate_tables(spark):
    tables = make_tables(
        spark,
        indicators=[
            {"indicator_id": "I1", "campaign_id": "C2"},
            {"indicator_id": "I2"},
        ],
        campaigns=[
            {"campaign_id": "C1", "actor_id": "T", "actor": {"actor_name": "Newt"}},
            {
                "campaign_id": "C2",
                "actor_id": "T",
                "actor": {"actor_name": "Newt, entered again"},
            },
        ],
    )
    joined_df = join_tables(tables, "threat_actors", "indicators")
    assert joined_df.columns == ["threat_actors", "indicators"]
    result_df = joined_df.select("indicators.indicator_id", "threat_actors.actor_name")
    assert to_multiset(result_df) == to_multiset([("I1", "Newt"), ("I2", None)])


@pytest.mark.parametrize(
    "names", [("indicators", "accounts"), ("risk_signals", "incidents")]
)
def test_rejects_tables_without_join_path(spark, names):
    with pytest.raises(ValueError, match="no chain"):
        join_tables(make_tables(spark), *names)
    with pytest.raises(ValueError, match="no chain"):
        summarise(
            make_tables(spark), [], {name: Measure("count", name) for name in names}
        )


COUNTS = {
    name: Measure("count", name)
    for name in ("accounts", "risk_signals", "account_actions")
}


@pytest.fixture
def family(spark):
    signals = [
        ("1", "A", "x", 1.0),
        ("1", "A", "x", 1.0),
        ("2", "A", "x", 2.0),
        ("3", "A", "y", None),
    ]
    signals += [("4", "B", "x", 6.0), ("5", "gone", "x", 9.0), ("6", None, "x", 9.0)]
    actions = [
        ("1", "A", "lock"),
        ("2", "A", "lock"),
        ("3", "A", "call"),
        ("4", "C", None),
    ]
    return make_tables(
        spark,
        accounts=[
            {"account_id": key, "segment": segment}
            for key, segment in zip("ABCD", ["big", "big", "big", None])
        ],
        risk_signals=[(*signal, None, None) for signal in signals],
        account_actions=[(*action, None, None, None, None) for action in actions],
    )


def test_joining_sibling_tables_returns_one_row_per_parent(family):
    expected = [("A", 1, 3, 3), ("B", 1, 1, 0), ("C", 1, 0, 1), ("D", 1, 0, 0)]
    assert to_multiset(
        summarise(family, ["accounts.account_id"], COUNTS)
    ) == to_multiset(expected)
    joined_df = join_tables(family, "risk_signals", "accounts", "account_actions")
    counts_df = joined_df.selectExpr(
        "accounts.account_id", "1", "risk_signals.rows", "account_actions.rows"
    )
    assert to_multiset(counts_df) == to_multiset(expected)
    assert join_tables(family, "risk_signals", "account_actions").count() == 4


def test_grouping_across_child_tables_does_not_double_count(family):
    group_cols = [
        "accounts.segment",
        "risk_signals.signal_type",
        "account_actions.action_type",
    ]
    signal_measures = {
        name: Measure(name, "risk_signals", "signal_value") for name in ("mean", "max")
    }
    assert to_multiset(
        summarise(family, group_cols, COUNTS | signal_measures)
    ) == to_multiset(
        [
            ("big", "x", "lock", 1, 2, 2, 1.5, 2.0),
            ("big", "x", "call", 1, 2, 1, 1.5, 2.0),
            ("big", "y", "lock", 1, 1, 2, None, None),
            ("big", "y", "call", 1, 1, 1, None, None),
            ("big", "x", None, 1, 1, 0, 6.0, 6.0),
            ("big", None, None, 1, 0, 1, None, None),
            (None, None, None, 1, 0, 0, None, None),
        ]
    )
    assert summarise(family, [], COUNTS | signal_measures).collect() == [
        (4, 4, 4, 3.0, 6.0)
    ]


def test_child_filter_keeps_matching_parents_and_their_rows_in_sibling_tables(family):
    group_cols = ["accounts.account_id"]
    assert to_multiset(
        summarise(family, group_cols, COUNTS, {"risk_signals": "signal_value >= 2"})
    ) == to_multiset([("A", 1, 1, 3), ("B", 1, 1, 0)])
    child_filters = {
        "risk_signals": "signal_type = 'x'",
        "account_actions": "action_type = 'lock'",
    }
    assert summarise(
        family, group_cols, {"accounts": COUNTS["accounts"]}, child_filters
    ).collect() == [("A", 1)]
    assert summarise(family, [], COUNTS, {"accounts": "segment IS NULL"}).collect() == [
        (1, 0, 0)
    ]
    with pytest.raises(ValueError, match="no chain"):
        summarise(family, [], COUNTS, {"campaigns": "is_severe_active"})


def test_distinct_count_deduplicates_values_across_parents(family):
    distinct_measures = {
        "signal_types": Measure("distinct", "risk_signals", "signal_type")
    }
    distinct_measures["action_types"] = Measure(
        "distinct", "account_actions", "action_type"
    )
    by_segment_df = summarise(family, ["accounts.segment"], distinct_measures | COUNTS)
    assert to_multiset(by_segment_df) == to_multiset(
        [("big", 2, 2, 3, 4, 4), (None, 0, 0, 1, 0, 0)]
    )
    assert summarise(family, [], distinct_measures).collect() == [(2, 2)]
    assert summarise(
        family, [], distinct_measures, {"accounts": "false"}
    ).collect() == [(0, 0)]


def test_aggregates_three_level_hierarchy_and_disambiguates_column_names(spark):
    tables = make_tables(
        spark,
        indicators=[
            {"campaign_id": key, "is_active": True, "confidence": 10}
            for key in ("C1", "C1", "C2", "C9")
        ],
        campaigns=[
            {"campaign_id": key, "actor_id": "T", "actor": {"is_active": False}}
            for key in ("C1", "C2", "C3")
        ],
    )
    measures = {name: Measure("count", name) for name in ("threat_actors", "campaigns")}
    measures["confidence"] = Measure("sum", "indicators", "confidence")
    summary_df = summarise(
        tables, ["threat_actors.is_active", "indicators.is_active"], measures
    )
    assert summary_df.columns[:2] == ["threat_actors_is_active", "indicators_is_active"]
    assert to_multiset(summary_df) == to_multiset(
        [(False, True, 1, 2, 30), (False, None, 1, 1, None)]
    )


def test_skewed_account_does_not_cause_join_fanout(spark):
    df = spark.range(100_000).selectExpr(
        "'A' AS account_id", "id AS signal_id", "id AS action_id", "id % 3 AS kind"
    )
    tables = {"accounts": df.limit(1), "risk_signals": df, "account_actions": df}
    summary_df = summarise(
        tables, ["risk_signals.kind", "account_actions.kind"], COUNTS
    )
    rows = []
    with settings(spark, LARGE_DATA_CONF):
        assert (
            max_shuffle_rows(spark, lambda: rows.extend(summary_df.collect()))
            <= 100_000
        )
    assert len(rows) == 9 and sum(row.risk_signals for row in rows) == 3 * 100_000


def test_join_child_aggregates_rejects_non_child_tables(spark):
    tables = make_tables(spark)
    with pytest.raises(ValueError, match="no relation"):
        join_child_aggregates(
            tables["accounts"], "accounts", {"indicators": tables["indicators"]}
        )
