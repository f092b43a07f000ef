"""Tests that the file layout enables data skipping for lookups, batches and updates."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    to_multiset,
    index_by_key,
    final_plan,
    rows_read,
    settings,
    table,
)
from watchfloor import SERVICE, Warehouse
from watchfloor.cases.files import build_case_files
from watchfloor.runbook.mining import action_plan
from watchfloor.sources import layout
from watchfloor.tools.accounts import get_account_risk
from watchfloor.triage.job import next_batch, run_triage

ROWS = 40_000


def generate_table(spark, name, num_rows, num_partitions, *exprs):
    df = spark.range(0, num_rows, 1, num_partitions).selectExpr(*exprs)
    return df.unionByName(table(spark, name), allowMissingColumns=True)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build tables of four files with five row groups each. Keys are unsorted, so every file spans the key range."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("large")), caller=SERVICE)
    exprs_by_table = {
        "accounts": ("md5(string(id)) AS account_id", "string(id) AS customer_name"),
        "account_risk_scores": (
            "md5(string(id)) AS account_id",
            "id % 101 AS risk_score",
        ),
        "incidents": (
            "md5(string(id)) AS account_id",
            "sha1(string(id)) AS incident_id",
            "'new' AS status",
        ),
        "indicator_intel": ("sha1(string(id)) AS indicator_value",),
        "triage_recommendations": (
            "sha1(string(id)) AS incident_id",
            "string(id) AS rationale",
        ),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ROW_GROUP_ROWS", ROWS // 20)
        for name, exprs in exprs_by_table.items():
            warehouse.replace(name, generate_table(spark, name, ROWS, 4, *exprs))
    return warehouse


def test_files_are_sorted_by_lookup_key(large):
    files = [
        pq.ParquetFile(path.removeprefix("file:"))
        for path in large["accounts"].inputFiles()
    ]
    assert [file.num_row_groups for file in files] == [5] * 4
    for file in files:
        keys = file.read(["account_id"])["account_id"].to_pylist()
        assert keys == sorted(keys)


def test_point_lookup_reads_one_row_group_per_table(spark, large):
    account_id, incident_id = spark.sql("SELECT md5('1234'), sha1('1234')").first()
    risk_df = get_account_risk(large, account_id)
    results = []
    assert rows_read(spark, lambda: results.extend(risk_df.collect())) <= 2 * ROWS // 20
    assert (
        rows_read(
            spark,
            lambda: results.extend(build_case_files(large, incident_id).collect()),
        )
        <= 5 * ROWS // 20
    )
    assert [(row.customer_name, row.risk_score) for row in results] == [
        ("1234", 1234 % 101)
    ] * 2
    with settings(spark, {"spark.sql.parquet.filterPushdown": "false"}):
        assert rows_read(spark, get_account_risk(large, account_id).collect) == 2 * ROWS


def test_skipping_missing_key_within_min_max_range_requires_bloom_filters(spark, large):
    def look_up_missing_key():
        assert large["accounts"].where("account_id = '8'").collect() == []

    assert rows_read(spark, look_up_missing_key) == 0
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert rows_read(spark, look_up_missing_key) == 4 * ROWS // 20


def test_updating_adjacent_keys_rewrites_one_file_after_compaction(spark, warehouse):
    unsorted_exprs = (
        "format_string('I%04d', id * 7919 % 4000) AS incident_id",
        "'new' AS status",
    )
    updates_df = spark.range(40).selectExpr(
        "format_string('I%04d', id) AS incident_id", "'new' AS status"
    )

    def update_and_count_rewritten_rows():
        warehouse.update("incidents", updates_df)
        return spark.read.parquet(warehouse.versions("incidents")[-1].path).count()

    warehouse.replace(
        "incidents", generate_table(spark, "incidents", 4_000, 4, *unsorted_exprs)
    )
    assert update_and_count_rewritten_rows() == 4_000
    warehouse.compact("incidents", files=8)
    assert (
        update_and_count_rewritten_rows() < 800
        and warehouse["incidents"].select("incident_id").distinct().count() == 4_000
    )


def test_compaction_range_partitions_keys_and_splits_hot_key_across_files(
    spark, warehouse
):
    exprs = (
        "string(id) AS signal_id",
        "if(id % 2 = 0, '8-hot', md5(string(id))) AS account_id",
    )
    warehouse.replace(
        "risk_signals", generate_table(spark, "risk_signals", 8_000, 4, *exprs)
    )
    warehouse.compact("risk_signals", files=8)
    files = [
        pq.read_table(path.removeprefix("file:"))
        for path in warehouse["risk_signals"].inputFiles()
    ]
    keys = [
        key
        for file_keys in sorted(file["account_id"].to_pylist() for file in files)
        for key in file_keys
    ]
    assert len(keys) == 8_000 and keys == sorted(keys) and max(map(len, files)) < 1_600


def test_scheduled_batches_prune_processed_incident_partitions(spark, warehouse):
    exprs = (
        "format_string('I%03d', id) AS incident_id",
        "timestamp_seconds(id) AS created_at",
        "if(id % 5 = 0, 'nothing known', 'mfa fatigue') AS narrative",
        "if(id % 2 = 0, 'new', 'triaged') AS status",
    )
    warehouse.replace("incidents", generate_table(spark, "incidents", 800, 4, *exprs))
    rule = {
        "rule_id": "R",
        "symptom_pattern": "mfa_fatigue",
        "action_plan": action_plan([], "manual_review"),
    }
    warehouse.replace(
        "runbook_rules", table(spark, "runbook_rules", rule | {"status": "approved"})
    )
    original_files = set(warehouse["incidents"].inputFiles())
    for _ in range(2):
        run_triage(warehouse, limit=40)

    # Temporarily corrupt every file of processed incidents so the next run fails if it reads any of them.
    backups = {
        path: path.read_bytes()
        for path in Path(warehouse.folder("incidents")).glob("*/*=false/*.parquet")
    }
    assert len(backups) >= 6
    for path, content in backups.items():
        assert "new" not in pq.ParquetFile(path).read(["status"])["status"].to_pylist()
        path.write_bytes(b"?" * len(content))
    assert "PartitionFilters: [isnotnull(is_open" in final_plan(next_batch(warehouse))
    third_batch_df = run_triage(warehouse, limit=40).outcomes()
    for path, content in backups.items():
        path.write_bytes(content)

    assert sorted(row.incident_id for row in third_batch_df.collect()) == [
        f"I{n:03}" for n in range(160, 240, 2)
    ]
    assert to_multiset(warehouse["incidents"].select("status")) == {
        ("new",): 280,
        ("triaged",): 496,
        ("uncovered",): 24,
    }
    active_files = {
        row[0]
        for row in warehouse["incidents"]
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    }
    assert (
        len(original_files & active_files) == 6
    )  # Out of eight; two files of open incidents were rewritten


def test_partitioning_preserves_all_statuses_and_excludes_emptied_directories(
    spark, warehouse
):
    edge_cases = ["", None, "NEW", "a/b=c", "new"]
    rows = (
        {"incident_id": str(n), "status": status, "created_at": at(1)}
        for n, status in enumerate(edge_cases)
    )
    warehouse.replace("incidents", table(spark, "incidents", *rows).coalesce(1))
    warehouse.publish("incidents", "default", "odd_statuses")
    for statuses in (edge_cases[::-1], edge_cases):
        updates = (
            {"incident_id": str(n), "status": status}
            for n, status in enumerate(statuses)
        )
        warehouse.update("incidents", table(spark, "incidents", *updates))
        for df in (warehouse["incidents"], spark.table("odd_statuses")):
            assert index_by_key(df, "incident_id", "status") == dict(
                zip("01234", statuses)
            )
    assert {Path(path).parts[-3] for path in warehouse["incidents"].inputFiles()} == {
        "000000003-rewrite"
    }
    warehouse.clear("incidents")
    assert (
        spark.table("odd_statuses").isEmpty()
        and warehouse.open_rows("incidents").isEmpty()
    )
    spark.sql("DROP VIEW odd_statuses")
