"""Streaming recovery tests: after a mid-batch crash and restart, each stream's output must match the batch job's."""

import json
from contextlib import closing
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    to_multiset,
    index_by_key,
    final_plan,
    make_df,
    rows_read,
    settings,
    stopping_at,
    table,
)
from watchfloor import SERVICE, Policy, Warehouse
from watchfloor.feed.records import get_rejected_records
from watchfloor.governance.masks import REDACTED
from watchfloor.governance.memberships import update_memberships, signed_in
from watchfloor.operators.joins import BroadcastKeys
from watchfloor.runbook.mining import action_plan
from watchfloor.runbook.review import NoApprovedRules
from watchfloor.streaming.answers import BucketedAnswers, StaticSnapshot
from watchfloor.streaming.feed import aggregate_sightings, start_feed_register
from watchfloor.streaming.incidents import start_exposure_tracking, start_triage
from watchfloor.streaming.landing import LandingConfig
from watchfloor.streaming.risk import start_current_risk, start_signal_bursts
from watchfloor.tools.registry import TOOLS
from watchfloor.tools.sql_functions import TOOL_TABLES
from watchfloor.triage.job import TriageResult
from watchfloor.triage.queries import triage_backlog


@pytest.fixture
def landing(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield LandingConfig(str(tmp_path / "landing"), files_per_batch=1)


def write_landing_batches(landing, *batches):
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(landing.folder)


def await_queries(queries):
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]


def run_with_crash(start_stream, warehouse, landing, method, table_name):
    with stopping_at(method, table_name, after=1), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        await_queries(start_stream(warehouse, landing))
    await_queries(start_stream(warehouse, landing))


def test_backfilled_scores_do_not_overwrite_newer_scores(spark, warehouse, landing):
    def make_scores(*rows):
        records = (
            {
                "score_id": key,
                "account_id": account,
                "score_date": day and at(day).date(),
            }
            for key, account, day in rows
        )
        return table(spark, "account_risk_scores", *records)

    write_landing_batches(
        landing,
        make_scores(("1", "A", 5), ("2", "B", None), ("3", None, 5)),
        make_scores(("4", "A", 4), ("0", "B", 1)),
    )
    run_with_crash(start_current_risk, warehouse, landing, "upsert", "current_risk")
    assert index_by_key(warehouse["current_risk"], "account_id", "score_id") == {
        "A": "1",
        "B": "0",
    }
    write_landing_batches(landing, make_scores(("5", "A", 5), ("9", "B", None)))
    await_queries(start_current_risk(warehouse, landing))
    assert index_by_key(warehouse["current_risk"], "account_id", "score_id") == {
        "A": "5",
        "B": "0",
    }


@pytest.mark.parametrize(
    "stop", [("upsert", "feed_register"), ("append", "quarantined_feed_records")]
)
def test_feed_register_and_quarantine_match_batch_results_after_restart(
    stocked, landing, stop
):
    records_df = stocked["feed_records"]
    write_landing_batches(
        landing, *(records_df.where(f"record_id % 3 = {part}") for part in range(3))
    )
    run_with_crash(start_feed_register, stocked, landing, *stop)
    assert to_multiset(stocked["feed_register"]) == to_multiset(
        aggregate_sightings(records_df)
    )
    assert to_multiset(stocked["quarantined_feed_records"]) == to_multiset(
        get_rejected_records(records_df)
    )


def test_large_payload_list_is_deduplicated_by_hash(spark):
    payloads = [{"response_md5": f"made:up:{n // 2}"} for n in range(100_000)]
    record = (
        1,
        at(1),
        "url_detail",
        json.dumps({"query_status": "ok", "payloads": payloads}),
    )
    sightings_df = aggregate_sightings(table(spark, "feed_records", record))
    assert tuple(
        sightings_df.selectExpr("count(*)", "max(sightings)", "min(indicator)").first()
    ) == (50_000, 1, "made:up:0")


def test_exposures_accumulate_across_micro_batches(
    spark, warehouse, landing, new_scratch
):
    def make_incidents(*rows):
        records = (
            {"indicator_value": value, "account_id": account, "created_at": at(day)}
            for value, account, day in rows
        )
        return table(spark, "incidents", *records)

    intel_rows = [
        {"indicator_id": "2", "indicator_value": "bad", "family": "Second"},
        {
            "indicator_id": "1",
            "indicator_value": "u",
            "payload_md5": "bad",
            "payload_sha256": "",
            "family": "First",
        },
    ]
    warehouse.replace("indicator_intel", table(spark, "indicator_intel", *intel_rows))
    write_landing_batches(
        landing, make_incidents(("bad", "A", 20), ("bad", None, 3), ("fine", "A", 3))
    )
    write_landing_batches(
        landing, make_incidents(("bad", "A", 1), ("bad", None, 4), ("", "A", 3))
    )
    run_with_crash(start_exposure_tracking, warehouse, landing, "upsert", "exposures")
    expected = [
        ("bad", "A", "First", 2, at(1), at(20)),
        ("bad", None, "First", 2, at(3), at(4)),
    ]
    assert (
        to_multiset(warehouse["exposures"]) == to_multiset(expected)
        and not new_scratch()
    )


def test_burst_detection_counts_late_signals_and_ignores_duplicates(
    spark, warehouse, landing
):
    early_signals = [
        ("1", "A", "x", 0.5, 1.0, at(1, 0, 15)),
        ("2", "A", "X", float("nan"), 1.0, at(1, 0, 29, 59)),
    ]
    other_signals = [
        ("3", "B", "x", 0.1, 1.0, at(1)),
        ("4", "B", "x", 0.1, 1.0, at(1)),
        ("5", "B", "x", 0.1, 1.0, at(1, 0, 15)),
    ]
    late_signal = ("6", "A", None, 0.7, 1.0, at(1, 0, 20))
    write_landing_batches(
        landing,
        table(
            spark,
            "risk_signals",
            *early_signals,
            *other_signals,
            ("7", "A", "x", 0.1, 1.0, at(28)),
        ),
    )
    write_landing_batches(
        landing,
        table(spark, "risk_signals", late_signal, *other_signals),
        table(spark, "risk_signals", late_signal, *early_signals),
    )
    run_with_crash(start_signal_bursts, warehouse, landing, "upsert", "signal_bursts")
    assert to_multiset(warehouse["signal_bursts"]) == to_multiset(
        [("A", at(1, 0, 15), 3, 2, 0.7)]
    )


def test_streaming_triage_recommends_exactly_once_despite_replay_and_redelivery(
    spark, tmp_path, tiny_tables, landing
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), tiny_tables, SERVICE)
    warehouse.clear("triage_recommendations")
    incidents_df = warehouse["incidents"]
    write_landing_batches(
        landing,
        incidents_df.where("hash(incident_id) > 0"),
        incidents_df.union(incidents_df),
    )
    run_with_crash(start_triage, warehouse, landing, "update", "incidents")

    expected_df = triage_backlog(spark, tiny_tables)
    assert to_multiset(
        TriageResult(warehouse["triage_outcomes"]).outcomes()
    ) == to_multiset(expected_df)
    recommended_df = expected_df.where("recommended_play IS NOT NULL").select(
        "incident_id"
    )
    assert to_multiset(
        warehouse["triage_recommendations"].select("incident_id")
    ) == to_multiset(recommended_df)
    assert warehouse["incidents"].where("status = 'new'").isEmpty()


def test_streaming_triage_requires_an_approved_rule(stocked, landing):
    stocked.clear("runbook_rules")
    with pytest.raises(NoApprovedRules):
        start_triage(stocked, landing)


def test_bucketed_answers_match_tool_output_and_prune_buckets(spark, stocked, tmp_path):
    answers = BucketedAnswers.build(
        stocked, list(TOOLS), str(tmp_path / "answers"), buckets=4
    )
    sample_row = (
        stocked["incidents"]
        .join(stocked["indicator_intel"], "indicator_value")
        .where("account_id <> ''")
        .first()
    )
    keys = [
        sample_row.indicator_value,
        sample_row.indicator_id,
        "ACC-001024",
        "unknown",
        "",
        None,
    ]
    keys_df = make_df(spark, "argument string", [(key,) for key in keys])
    for tool in TOOLS.values():
        expected = to_multiset(tool.run(stocked, keys))
        assert expected and all(
            to_multiset(answers(tool, key_input)) == expected
            for key_input in (keys, BroadcastKeys(keys_df), keys_df)
        )
        lookup_key = (
            "ACC-001024"
            if tool.parameter == "account_id"
            else sample_row.indicator_value
        )
        # Spark prunes buckets either way, but the plan only reports it for a bucketed scan.
        with settings(
            spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
        ):
            assert "SelectedBucketsCount: 1 out of 4" in final_plan(
                answers(tool, lookup_key)
            )
    assert not spark.catalog.listTables(pattern="bucketed_*")


def test_micro_batch_reads_only_matching_buckets_and_cleans_up_scratch_files(
    spark, warehouse, landing, new_scratch
):
    accounts_df = spark.range(16_000).selectExpr("string(id) AS account_id")
    for table_name in TOOL_TABLES:
        df = table(spark, table_name).unionByName(accounts_df, allowMissingColumns=True)
        warehouse.replace(
            table_name, df if table_name.startswith("account") else df.limit(0)
        )
    plan = action_plan(["get_account_risk", "get_account_actions"], "manual_review")
    rule = {
        "rule_id": "R",
        "symptom_pattern": "x",
        "action_plan": plan,
        "status": "approved",
    }
    warehouse.replace("runbook_rules", table(spark, "runbook_rules", rule))

    def write_incident(key):
        incident = {
            "incident_id": key,
            "account_id": key,
            "narrative": "x",
            "status": "new",
        }
        write_landing_batches(landing, table(spark, "incidents", incident))

    write_incident("1")
    # Disable Parquet predicate pushdown so that only bucket pruning can reduce the rows scanned.
    with settings(spark, {"spark.sql.parquet.filterPushdown": "false"}):
        (query,) = start_triage(
            warehouse, replace(landing, every="1 second"), buckets=16
        )
        try:
            query.processAllAvailable()
            assert (
                1_800
                < rows_read(
                    spark, lambda: (write_incident("2"), query.processAllAvailable())
                )
                < 2_400
            )
        finally:
            query.stop()
    evidence = index_by_key(
        warehouse["triage_recommendations"], "incident_id", "evidence_calls.row_count"
    )
    assert evidence == {"1": (1, 1), "2": (1, 1)} and not new_scratch()


def test_static_snapshot_rebuilds_on_rule_change_revocation_or_expiry(
    spark, stocked, new_scratch
):
    def set_approved_rule(tool):
        rule = {
            "rule_id": tool,
            "action_plan": action_plan([tool], "manual_review"),
            "status": "approved",
        }
        stocked.replace("runbook_rules", table(spark, "runbook_rules", rule))

    def refresh_and_check_rebuilt(snapshot):
        scratch_before = new_scratch()
        snapshot.refresh()
        assert len(new_scratch()) == 1
        return new_scratch() != scratch_before

    def is_masked(snapshot):
        return (
            snapshot.answers(TOOLS["get_account_risk"], "ACC-001024")
            .first()
            .customer_name
            == REDACTED
        )

    set_approved_rule("get_account_risk")
    member_warehouse = signed_in(
        stocked, Policy("soc", memberships={"ana": ["soc"]}), "ana"
    )
    with closing(
        StaticSnapshot(member_warehouse, 2, max_age_seconds=3_600)
    ) as snapshot:
        assert (
            refresh_and_check_rebuilt(snapshot)
            and not refresh_and_check_rebuilt(snapshot)
            and not is_masked(snapshot)
        )
        update_memberships(member_warehouse, leaving=[("ana", "soc")])
        assert refresh_and_check_rebuilt(snapshot) and is_masked(snapshot)
        set_approved_rule("enrich_indicator")
        assert refresh_and_check_rebuilt(snapshot) and list(
            snapshot.answers.stored
        ) == [snapshot.rules.first().rule_id] == ["enrich_indicator"]
    with closing(StaticSnapshot(stocked, 2, max_age_seconds=0)) as snapshot:
        assert refresh_and_check_rebuilt(snapshot) and refresh_and_check_rebuilt(
            snapshot
        )
    assert not new_scratch()
