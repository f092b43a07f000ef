import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    LARGE_DATA_CONF,
    at,
    to_multiset,
    index_by_key,
    final_plan,
    make_df,
    settings,
    max_shuffle_rows,
    table,
)
from watchfloor import GUEST, Warehouse
from watchfloor.session import checkpoint, get_shared_dir
from watchfloor.sources import files


def make_url_statuses(spark, **status_by_url):
    return table(spark, "url_statuses", *status_by_url.items())


def test_derived_tables_start_empty_and_missing_source_tables_raise(warehouse):
    assert "url_statuses" not in warehouse
    assert (
        warehouse["url_statuses"].columns == ["url", "url_status"]
        and warehouse["url_statuses"].count() == 0
    )
    with pytest.raises(FileNotFoundError, match="accounts"):
        warehouse["accounts"]


def test_reads_are_snapshot_isolated(spark, warehouse):
    warehouse.replace("url_statuses", make_url_statuses(spark, a="online"))
    snapshot_df = warehouse["url_statuses"]
    warehouse.replace(
        "url_statuses", snapshot_df.selectExpr("url", "'offline' AS url_status")
    )
    assert to_multiset(snapshot_df) == to_multiset([("a", "online")])
    assert to_multiset(warehouse["url_statuses"]) == to_multiset([("a", "offline")])


def test_append_is_atomic_and_retries_are_idempotent(spark, warehouse):
    warehouse.replace("url_statuses", make_url_statuses(spark, a="online"))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS url", "if(id = 3, raise_error('lost'), '') AS url_status"
    )
    with pytest.raises(PySparkException):
        warehouse.append("url_statuses", failing_df, "pull-1")
    assert to_multiset(warehouse["url_statuses"]) == to_multiset([("a", "online")])
    for _ in range(2):
        warehouse.append("url_statuses", make_url_statuses(spark, b="online"), "pull-1")
    assert to_multiset(warehouse["url_statuses"]) == to_multiset(
        [("a", "online"), ("b", "online")]
    )


def test_upsert_is_null_safe_and_needs_no_merge_on_read(spark, warehouse):
    for n in range(5):
        warehouse.upsert(
            "url_statuses",
            table(spark, "url_statuses", (None, str(n)), (f"u{n % 2}", str(n))),
        )
    assert not re.search(
        "Join|Aggregate|Exchange", final_plan(warehouse["url_statuses"])
    )
    assert to_multiset(warehouse["url_statuses"]) == to_multiset(
        [(None, "4"), ("u0", "4"), ("u1", "3")]
    )


def test_repeated_upserts_do_not_rewrite_or_shuffle_unaffected_files(spark, warehouse):
    num_batches, rows_per_file = 18, 100
    urls_df = spark.range(0, 5_000, 1, 5_000 // rows_per_file).selectExpr(
        "string(id) AS url", "'old' AS url_status"
    )
    warehouse.replace("url_statuses", urls_df)
    for n in range(num_batches):
        warehouse.upsert("url_statuses", table(spark, "url_statuses", (str(n), "new")))
    expected = {str(n): "new" if n < num_batches else "old" for n in range(5_000)}
    assert index_by_key(warehouse["url_statuses"], "url", "url_status") == expected
    assert (
        spark.read.parquet(f"{warehouse.folder('url_statuses')}/*/*.parquet").count()
        <= 5_000 + num_batches * rows_per_file
    )

    matched_df = warehouse.around(
        "url_statuses", table(spark, "url_statuses", ("3", None), ("4000", None))
    )
    three_file_batch_df = urls_df.where("int(url) BETWEEN 1000 AND 1299")
    with settings(spark, LARGE_DATA_CONF):
        assert max_shuffle_rows(spark, matched_df.distinct().collect) < 10
        assert (
            max_shuffle_rows(
                spark, lambda: warehouse.upsert("url_statuses", three_file_batch_df)
            )
            < 4 * rows_per_file
        )
    assert to_multiset(matched_df) == to_multiset([("3", "new"), ("4000", "old")])


def test_updates_change_only_mutable_columns_of_existing_rows(spark, warehouse):
    def make_incident(key, status, narrative="kept"):
        return {"incident_id": key, "status": status, "narrative": narrative}

    warehouse.replace(
        "incidents",
        table(spark, "incidents", make_incident("a", "new"), make_incident("b", "new")),
    )
    warehouse.update(
        "incidents",
        table(
            spark,
            "incidents",
            make_incident("a", "triaged", "ignored"),
            make_incident("c", "x"),
        ),
    )
    warehouse.update(
        "incidents", table(spark, "incidents", make_incident("a", "uncovered"))
    )
    warehouse.append("incidents", table(spark, "incidents", make_incident("c", "new")))
    expected = {"a": ("uncovered", "kept"), "b": ("new", "kept"), "c": ("new", "kept")}
    assert (
        index_by_key(warehouse["incidents"], "incident_id", "status", "narrative")
        == expected
    )
    warehouse.update("incidents", table(spark, "incidents"))
    warehouse.update(
        "incidents",
        table(
            spark,
            "incidents",
            make_incident("a", "triaged"),
            make_incident("a", "uncovered"),
        ),
    )
    assert (
        index_by_key(warehouse["incidents"], "incident_id", "status", "narrative")
        == expected
    )


def test_repeated_updates_do_not_modify_source_or_hide_new_source_rows(spark, tmp_path):
    def append_to_source(*keys):
        df = table(
            spark, "incidents", *({"incident_id": key, "status": "new"} for key in keys)
        )
        df.write.mode("append").parquet(f"{tmp_path}/source/incidents.parquet")

    warehouse = Warehouse(spark, f"{tmp_path}/root", f"{tmp_path}/source")
    append_to_source("a", "b")
    for n, key in enumerate("abbbb"):
        warehouse.update(
            "incidents",
            table(spark, "incidents", {"incident_id": key, "status": str(n)}),
        )
    warehouse.append(
        "incidents", table(spark, "incidents", {"incident_id": "d", "status": "new"})
    )
    append_to_source("c")
    assert index_by_key(warehouse["incidents"], "incident_id", "status") == {
        "a": "0",
        "b": "4",
        "c": "new",
        "d": "new",
    }
    assert to_multiset(
        Warehouse.reading(spark, warehouse.source)["incidents"].select("status")
    ) == {("new",): 3}


def test_source_table_changes_affect_only_working_copy(spark, stocked, tiny_tables):
    stocked.clear("runbook_rules")
    assert stocked["runbook_rules"].count() == 0
    assert Warehouse.reading(spark, tiny_tables)["runbook_rules"].count() > 0
    with pytest.raises(PermissionError):
        Warehouse.reading(spark, tiny_tables).clear("runbook_rules")


def test_compaction_by_unprivileged_caller_preserves_unmasked_values(spark, warehouse):
    warehouse.upsert(
        "current_risk",
        table(spark, "current_risk", {"account_id": "a", "risk_score": 77}),
    )
    warehouse.as_caller(GUEST).compact("current_risk")
    assert warehouse["current_risk"].first().risk_score == 77
    assert warehouse.as_caller(GUEST)["current_risk"].first().risk_score is None


def test_rejects_path_traversal_in_batch_name(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        warehouse.append("url_statuses", make_url_statuses(spark), "../elsewhere")


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_cluster_requires_configured_shared_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


MIXED_TYPES_SCHEMA = (
    "text string, whole int, real double, flag boolean, day date, moment timestamp"
)


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (files.write_csv, files.read_csv),
        (files.write_json_lines, files.read_json_lines),
    ],
)
def test_file_round_trip_preserves_all_values(spark, tmp_path, write, read):
    texts = [
        "text",
        " a ",
        " ",
        '"',
        'x "y", z',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "end\\",
        '\\"',
        "#1",
        "null",
        "é😀",
        "a\0b",
    ]
    rows = [
        (text, -1, 0.1 + 0.2, True, date(2026, 3, 4), at(4, 5, 6, 7, 123456))
        for text in texts
    ]
    rows += [
        (None, None, value, None, None, None)
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    write(
        make_df(spark, MIXED_TYPES_SCHEMA, rows).repartition(3), str(tmp_path / "out")
    )
    assert to_multiset(
        read(spark, str(tmp_path / "out"), MIXED_TYPES_SCHEMA)
    ) == to_multiset(rows)


def test_malformed_csv_values_become_null_without_dropping_rows(spark, tmp_path):
    lines = [
        "text,whole,real,flag,day,moment",
        "a,low,1.5,True,unknown,2026-03-04 05:06:07",
        '"",7,x,maybe,2026-03-04,',
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    expected = [
        ("a", None, 1.5, True, None, at(4, 5, 6, 7)),
        (None, 7, None, None, date(2026, 3, 4), None),
    ]
    assert to_multiset(
        files.read_csv(spark, str(tmp_path / "export.csv"), MIXED_TYPES_SCHEMA)
    ) == to_multiset(expected)
