"""Check that case files and chat answers minimize shuffling of incident narratives and can be built concurrently."""

import json
import time
from functools import partial

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    index_by_key,
    make_df,
    settings,
    stage_counters,
    table,
    make_tables,
)
from watchfloor import Policy, Warehouse
from watchfloor.cases.files import build_case_files
from watchfloor.models.agent import Agent, answer_chats
from watchfloor.operators.joins import lookup_join, lookup_join_many
from watchfloor.session import run_concurrently, stage

INCIDENTS, NARRATIVE_BYTES = 2_000, 2_048


@pytest.fixture
def wordy_queue(spark, warehouse):
    """Return a warehouse of incidents with long synthetic narratives, made of hashes to resist shuffle compression."""
    narrative = f"array_join(transform(sequence(1, {NARRATIVE_BYTES // 64}), n -> sha2(concat(id, '/', n), 256)), '')"
    df = spark.range(INCIDENTS).selectExpr(
        "concat('INC-', id) AS incident_id",
        f"{narrative} AS narrative",
        "string(id % 7) AS indicator_value",
        "string(id % 5) AS account_id",
    )
    warehouse.replace(
        "incidents", df.unionByName(table(spark, "incidents"), allowMissingColumns=True)
    )
    return warehouse


def narrative_shuffle_ratio(spark, job):
    """Return the shuffle bytes written by ``job`` divided by the total size of all narratives."""
    with settings(spark, LARGE_DATA_CONF):
        shuffle_bytes = stage_counters(
            spark, job, "internal.metrics.shuffle.write.bytesWritten"
        )
    return sum(shuffle_bytes) / (INCIDENTS * NARRATIVE_BYTES)


def make_case_tables(spark, incidents_df):
    tables = make_tables(
        spark,
        triage_recommendations=[
            {"incident_id": key, "rationale": "why"} for key in ("INC-1", "1/1", None)
        ],
        indicator_intel=[
            {"indicator_value": value, "family": f"F{value}"}
            for value in ("1", "2", None)
        ],
        accounts=[
            {"account_id": key, "segment": f"S{key}"} for key in ("1", "2", None)
        ],
    )
    tables["incidents"] = incidents_df
    return tables


def test_case_files_shuffle_each_narrative_once(spark, wordy_queue):
    tables = make_case_tables(spark, wordy_queue["incidents"])
    assert narrative_shuffle_ratio(spark, lambda: stage(build_case_files(tables))) < 1.3


def test_case_files_handle_duplicate_and_null_join_keys(spark):
    expected = [
        ("INC-1", "1", "1", "why", "F1", "S1"),
        ("INC-1", "1", "1", "why", "F1", "S1"),
        ("INC-1", "2", "3", "why", "F2", None),
        ("INC-2", None, "2", None, None, "S2"),
        (None, "1", "1", None, "F1", "S1"),
        (None, None, None, None, None, None),
    ]
    keys = ("incident_id", "indicator_value", "account_id")
    tables = make_case_tables(
        spark, table(spark, "incidents", *(dict(zip(keys, row)) for row in expected))
    )
    with settings(spark, LARGE_DATA_CONF):
        assert to_multiset(
            build_case_files(tables).select(*keys, "rationale", "family", "segment")
        ) == to_multiset(expected)
    assert build_case_files(tables).dtypes == build_case_files(tables, ["INC-1"]).dtypes


def test_lookup_join_many_matches_sequential_joins_and_distributes_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("watchfloor.operators.joins.PART_ROWS", 400)
    account_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS account"
    df = spark.range(4_800).selectExpr(
        "id", account_expr, "if(id % 2 = 0, 0, id) AS value"
    )
    lookups = {
        key: spark.range(-1, 500).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in df.columns
    }
    expected_df = df
    for key, lookup_df in lookups.items():
        expected_df = lookup_join(expected_df, lookup_df, [key])
    with settings(spark, LARGE_DATA_CONF):
        actual = (
            lookup_join_many(df, lookups, together="account")
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected_df)
    assert max(to_multiset(row[-1] for row in actual).values()) < 600


def test_chats_shuffle_only_referenced_narratives(spark, wordy_queue):
    # The chats, users and model response are synthetic test data.
    turns = [
        (1, 0, "user", "INC-1?"),
        (2, 0, "user", "INC-2?"),
        (3, 0, "user", "INC-99999?"),
    ]
    chats_df = make_df(
        spark, "conv_id bigint, turn int, role string, text string", turns
    )
    callers_df = make_df(
        spark, "conv_id bigint, caller string", [(1, "ana"), (2, "cy"), (3, "cy")]
    )
    agent = Agent(lambda prompt: json.dumps({"recommended_play": "manual_review"}))
    outcomes = {}

    def collect_outcomes():
        answers_df = answer_chats(
            wordy_queue, chats_df, callers_df, Policy("soc", extra_users="ana"), agent
        )
        outcomes.update(index_by_key(answers_df, "conv_id", "outcome"))

    assert narrative_shuffle_ratio(spark, collect_outcomes) < 0.1
    assert outcomes == {1: "decided", 2: "decided", 3: "not_found"}


def test_concurrent_evidence_appends_update_view_sequentially(
    spark, warehouse, monkeypatch
):
    warehouse.publish("tool_outputs", "default", "shared_evidence")
    original_define_view = Warehouse._define_view
    active_calls = []
    concurrency_levels = []

    def define_view_with_delay(*args):
        active_calls.append(args)
        time.sleep(0.5)
        concurrency_levels.append(len(active_calls))
        original_define_view(*args)
        active_calls.pop()

    monkeypatch.setattr(Warehouse, "_define_view", define_view_with_delay)
    outputs = {
        call_id: table(spark, "tool_outputs", {"call_id": call_id}) for call_id in "abc"
    }
    run_concurrently(
        spark,
        (
            partial(warehouse.append, "tool_outputs", df, call_id)
            for call_id, df in outputs.items()
        ),
    )
    assert concurrency_levels == [1, 1, 1]
    assert to_multiset(spark.table("shared_evidence").select("call_id")) == to_multiset(
        [("a",), ("b",), ("c",)]
    )
    spark.sql("DROP VIEW shared_evidence")
