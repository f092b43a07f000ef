"""Tests for reading large multiline CSV files. All data is synthetic, and some is deliberately malformed."""

import csv
import random

import pytest

from tests.support import to_multiset, settings
from watchfloor.foundation.load import load_table
from watchfloor.sources.files import read_csv, read_csv_in_splits
from watchfloor.sources.schemas import TABLES

CSV_SCHEMA = "number int, first string, second string"


def small_splits(spark, size):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size),
            "spark.sql.files.openCostInBytes": "0",
        },
    )


def make_ambiguous_rows(seed, count):
    """Generate rows whose values resemble records, blank lines or headers when a split starts mid-value."""
    rng = random.Random(seed)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\\",
        '\n7,"x",y\n',
        "\r\n",
    ]
    return [
        (n, *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2)))
        for n in range(count)
    ]


def export(path, rows, header=("number", "first", "second"), line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


def test_records_stay_intact_across_split_boundaries(spark, tmp_path):
    large_row = (
        -1,
        "no quote in this line\n" * 60,
        "x" * 900,
    )  # Each string value spans several splits
    files = {
        "a.csv": [*make_ambiguous_rows(0, 150), large_row, *make_ambiguous_rows(1, 50)],
        "b.csv": make_ambiguous_rows(2, 3),
        "c.csv": [],
    }
    for name, rows in files.items():
        export(tmp_path / name, rows)
    (tmp_path / "empty.csv").touch()
    expected = to_multiset(
        (number, first or None, second or None)
        for rows in files.values()
        for number, first, second in rows
    )
    with small_splits(spark, 211):
        assert (
            to_multiset(read_csv_in_splits(spark, str(tmp_path), CSV_SCHEMA))
            == expected
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_split_read_matches_single_task_read_for_malformed_csv(
    spark, tmp_path, line_end
):
    lines = [
        '1,5" disk,x',
        "",
        '2,"two',
        'lines",y',
        'low,"",',
        "4,short",
        "5,a,b,surplus",
        '6,c"d,"e',
        '"',
    ]
    text = line_end.join(
        ["\N{BYTE ORDER MARK}number,first,second", *lines * 12, '7,z,"cut', "off"]
    )
    (tmp_path / "untidy.csv").write_bytes(text.encode())
    single_task_rows = to_multiset(read_csv(spark, str(tmp_path), CSV_SCHEMA))
    assert single_task_rows.total() == 6 * 12 + 1
    with small_splits(spark, 97):
        assert (
            to_multiset(read_csv_in_splits(spark, str(tmp_path), CSV_SCHEMA))
            == single_task_rows
        )


def test_large_csv_loads_in_multiple_tasks_and_cleans_up_scratch_files(
    spark, warehouse, tmp_path, new_scratch
):
    columns = TABLES["investigations"].schema.names
    notes = {
        f"INV-{n}": f'Saw "{n}".\nOutcome: fine,\nor not' if n % 2 else "plain"
        for n in range(600)
    }
    records = (
        {"investigation_id": key, "detailed_notes": text} for key, text in notes.items()
    )
    export(
        tmp_path / "investigations.csv",
        [list(map(record.get, columns)) for record in records],
        columns,
    )
    with small_splits(spark, 4096), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert load_table(warehouse, "investigations", str(tmp_path)) == 600
    loaded_df = warehouse["investigations"]
    assert (
        dict(loaded_df.select("investigation_id", "detailed_notes").collect()) == notes
    )
    assert len(loaded_df.inputFiles()) > 4 and not new_scratch()
