"""CSV and JSON Lines readers and writers, with consistent options so that values round-trip unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from watchfloor.session import Materializer, stage
from watchfloor.sources.split_csv import read_records

_CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession, path: str, columns: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, using ``columns`` as the schema. Empty and unparseable values become null.

    Multiline mode reads each file in a single task, which suits exports that have many files or are compressed.
    For large files use :func:`read_csv_in_splits`, or pass ``multi_line=False`` if no values contain line breaks.
    """
    return (
        spark.read.schema(columns)
        .options(**_CSV_OPTIONS, mode="PERMISSIVE", multiLine=multi_line)
        .csv(path)
    )


def read_csv_in_splits(
    spark: SparkSession, path: str, columns: str, materialize: Materializer = stage
) -> DataFrame:
    """Read CSV like :func:`read_csv`, with one task per file split. The result reads tables written by ``materialize``."""
    records = read_records(spark.read.text(path, lineSep="\n"), materialize)
    return records.select(
        inline(array(from_csv("record", columns, _CSV_OPTIONS | {"header": "false"})))
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header to a new directory, preserving quotes, line breaks, surrounding whitespace and microseconds."""
    rows.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIMESTAMP_FORMAT
    ).csv(path)


def read_json_lines(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read JSON Lines, using ``columns`` as the schema. Blank lines are skipped and malformed lines raise an error."""
    return (
        spark.read.schema(columns).options(timeZone="UTC", mode="FAILFAST").json(path)
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row to a new directory."""
    rows.write.options(timeZone="UTC", timestampFormat=TIMESTAMP_FORMAT).json(path)
