"""Check that backlog processing avoids computing or materializing unused tool results, incidents and copies."""

from contextlib import contextmanager
from dataclasses import replace

import pytest

from tests.support import to_multiset, index_by_key, final_plan, table
from watchfloor.operators.joins import build_key_prefilter
from watchfloor.runbook.mining import action_plan
from watchfloor.session import scratch_tables
from watchfloor.streaming import answers, incidents
from watchfloor.streaming.landing import LandingConfig
from watchfloor.tools.sql_functions import TOOL_TABLES


@pytest.fixture
def landing(spark, warehouse, tmp_path):
    """Write 50 incidents to the warehouse and the landing directory. Only the first has status ``new``."""
    statuses = ["new"] + ["triaged"] * 49
    plan = action_plan(
        ["get_account_actions", "get_account_risk", "blast_radius"], "manual_review"
    )
    base_incident = {"account_id": "A", "indicator_value": "v", "narrative": "x"}
    rows_by_table = {
        "incidents": [
            base_incident | {"incident_id": str(n), "status": status}
            for n, status in enumerate(statuses)
        ],
        "account_actions": [{"account_id": key} for key in "AAB"],
        "runbook_rules": [
            {
                "rule_id": "R",
                "symptom_pattern": "x",
                "action_plan": plan,
                "status": "approved",
            }
        ],
    }
    for name in ("runbook_rules", *TOOL_TABLES):
        warehouse.replace(name, table(spark, name, *rows_by_table.get(name, ())))
    warehouse["incidents"].coalesce(1).write.parquet(str(tmp_path / "landing"))
    return LandingConfig(str(tmp_path / "landing"))


@pytest.mark.parametrize(("files_per_batch", "n_stored"), [(None, 0), (1, 3)])
def test_tool_results_for_all_keys_are_materialized_only_if_more_batches_can_follow(
    warehouse, landing, monkeypatch, files_per_batch, n_stored
):
    original_bucketed, calls = answers.bucketed, []
    monkeypatch.setattr(
        answers,
        "bucketed",
        lambda *args: calls.append(args) or original_bucketed(*args),
    )
    incidents.start_triage(
        warehouse, replace(landing, files_per_batch=files_per_batch)
    )[0].awaitTermination()
    assert index_by_key(
        warehouse["triage_recommendations"], "incident_id", "evidence_calls.row_count"
    ) == {"0": (2, 0, 1)}
    assert len(calls) == n_stored


def test_stream_does_not_materialize_already_triaged_incidents(
    warehouse, landing, monkeypatch
):
    row_counts = []

    @contextmanager
    def spy_scratch_tables(spark):
        with scratch_tables(spark) as materialize:
            yield lambda df: row_counts.append(df.count()) or materialize(df)

    monkeypatch.setattr(incidents, "scratch_tables", spy_scratch_tables)
    incidents.start_triage(warehouse, landing)[0].awaitTermination()
    assert row_counts == [1] and to_multiset(
        warehouse["incidents"].select("status")
    ) == {("triaged",): 50}


@pytest.mark.parametrize(("n_keys", "broadcast"), [(300, True), (5_000, False)])
def test_prefilter_skips_broadcast_when_keys_exceed_slot_count(
    spark, monkeypatch, n_keys, broadcast
):
    monkeypatch.setattr("watchfloor.operators.joins.NARROWING_SLOTS", 2_048)
    df = spark.range(10_000)
    keys_df = spark.range(n_keys)
    prefiltered_df = build_key_prefilter(keys_df, ["id"])(df)
    assert to_multiset(keys_df) <= to_multiset(prefiltered_df) <= to_multiset(df)
    assert ("Broadcast" in final_plan(prefiltered_df)) == broadcast


def test_source_table_supports_custom_path(spark, warehouse, tmp_path):
    source_dir = str(tmp_path / "elsewhere")
    table(spark, "incidents", {"incident_id": "1", "status": "new"}).write.parquet(
        source_dir
    )
    linked = replace(warehouse, source_paths={"incidents": source_dir})
    linked.update(
        "incidents",
        table(spark, "incidents", {"incident_id": "1", "status": "triaged"}),
    )
    assert (
        index_by_key(linked["incidents"], "incident_id", "status") == {"1": "triaged"}
        and "accounts" not in linked
    )
    assert index_by_key(spark.read.parquet(source_dir), "incident_id", "status") == {
        "1": "new"
    }
