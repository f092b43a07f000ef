"""Spark session setup, shared scratch storage and concurrent job submission."""

import atexit
import itertools
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to the shared directory and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]

# Static settings that Spark only accepts at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    # A triage batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The library has no per-session artifacts, and looking them up slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values set by the cluster or the submitter take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Always split skewed partitions, and use shuffled hash joins when runtime partition sizes fit in memory.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "watchfloor",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_if_unset(spark, SQL_DEFAULTS)
    if any(
        spark.conf.get(f"spark.sql.adaptive.{name}").lower() != "true"
        for name in ("enabled", "skewJoin.enabled")
    ):
        log.warning(
            "adaptive skew joins are off, so a hot account or indicator will be joined in a single task"
        )
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder of its own,
    which goes away with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir()
    if (
        checkpoint_dir is None
        or f"{urlparse(shared_dir).path.rstrip('/')}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="watchfloor-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that an executor failure cannot change or lose them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet, for column pruning and accurate size statistics.

    Use this in loops. A checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    return _stored(rows, new_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path under the shared directory and delete it on exit."""
    scratch_dir = new_scratch_dir(spark, "scratch")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stage` whose tables are deleted on exit."""
    table_ids = itertools.count()
    with scratch_space(spark) as scratch_dir:
        yield lambda rows: _stored(rows, f"{scratch_dir}/{next(table_ids)}")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    One job's straggler tasks then overlap with the other jobs instead of leaving executors idle.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
