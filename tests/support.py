"""Test helpers for building small DataFrames and comparing results."""

import inspect
import itertools
import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor import Warehouse
from watchfloor.sources.schemas import TABLES


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark, name, *rows):
    return make_df(spark, TABLES[name].columns, rows)


def make_tables(spark, **rows_by_table):
    """Return a dict that builds source tables on access. Tables with no rows given are empty."""

    class LazyTables(dict):
        def __missing__(self, name):
            return table(spark, name, *rows_by_table.get(name, ()))

    return LazyTables()


def at(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a UTC timestamp in March 2026."""
    return datetime(2026, 3, day, hour, minute, second, microsecond, tzinfo=UTC)


def comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(
        map(comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def index_by_key(df, key, *columns):
    """Map each ``key``, which must be unique, to its column value, or to a tuple if several columns are given."""
    rows = [comparable(row) for row in df.select(key, *columns).collect()]
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(sql)
        assert result_df.columns == reference.columns
        expected = to_multiset(reference.fetchall())
    actual = to_multiset(result_df)
    missing = list((expected - actual).elements())
    unexpected = list((actual - expected).elements())
    if missing or unexpected:
        raise AssertionError(
            f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:2]}; "
            f"{len(unexpected)} too many, such as {sorted(unexpected, key=repr)[:2]}"
        )


def public_queries(module):
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``sf_dir``."""
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    ]


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def stage_counters(spark, job, metric):
    """Run ``job`` and return ``metric`` for each completed stage, read from an event log covering only that run."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            log_conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        context.addSparkListener(listener)
        try:
            job()
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    assert stages, "the job ran no stage"
    return [
        sum(
            counter["Value"]
            for counter in stage["Accumulables"]
            if counter["Name"] == metric
        )
        for stage in stages
    ]


def max_shuffle_rows(spark, job):
    """Run ``job`` and return the maximum number of shuffle records written by any stage."""
    return max(
        stage_counters(spark, job, "internal.metrics.shuffle.write.recordsWritten")
    )


def rows_read(spark, job):
    """Run ``job`` and return the total number of rows read by its file scans."""
    return sum(stage_counters(spark, job, "internal.metrics.input.recordsRead"))


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Force large-data query plans on small inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


class Stopped(Exception):
    """Raised to simulate a driver crash during a job."""


@contextmanager
def stopping_at(method, table_name, after=0):
    """Allow ``after`` writes to ``table_name`` via ``method``, then raise ``Stopped`` before the next."""
    original_write = getattr(Warehouse, method)
    attempts = itertools.count()

    def failing_write(warehouse, name, *args, **kwargs):
        if name == table_name and next(attempts) >= after:
            raise Stopped(f"stopped before writing to {name}")
        return original_write(warehouse, name, *args, **kwargs)

    with mock.patch.object(Warehouse, method, failing_write):
        yield
