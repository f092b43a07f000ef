"""Read a landing directory as a streaming file source."""

import threading
from collections.abc import Callable
from contextlib import ExitStack, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchfloor.session import defaults
from watchfloor.sources.schemas import TABLES
from watchfloor.sources.warehouse import Warehouse

# State is never evicted, so it must stay off the heap. RocksDB stores it on executor disks and checkpoints
# only each micro-batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingConfig:
    """File source and trigger settings for a table's landing directory.

    ``every`` is the trigger interval, such as '15 minutes'. If unset, the job processes the available files and stops.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    every: str | None = None

    @property
    def in_one_batch(self) -> bool:
        """Whether the job processes all available files in a single micro-batch and then stops."""
        return not (self.every or self.files_per_batch)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the landing directory as a stream with the declared schema of ``table``."""
        reader = spark.readStream.format(self.file_format).schema(TABLES[table].columns)
        reader = reader.option(
            "maxFileAge", "3650d"
        )  # The default silently skips files over a week old
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder)

    def start(
        self,
        warehouse: Warehouse,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each batch's new or updated rows and a replay-stable name."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.folder(f"streams/{name}"))
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"{name}-{batch_id}")
            )
            .trigger(**trigger)
        )
        with defaults(
            warehouse.spark, STATE_SETTINGS
        ):  # A query copies the session config when it starts
            return writer.start()

    def keep_current(
        self, warehouse: Warehouse, table: str, aggregate: DataFrame
    ) -> StreamingQuery:
        """Upsert a streaming aggregate's updated rows, so each micro-batch's cost scales with the rows it changes.

        Replayed batches are rewritten idempotently rather than skipped: Spark commits state only by computing a batch.
        """
        return self.start(
            warehouse,
            table,
            aggregate,
            lambda batch_df, _: warehouse.upsert(table, batch_df),
        )


def release_on_termination(query: StreamingQuery, stack: ExitStack) -> StreamingQuery:
    """Take ownership of the contexts in ``stack`` and close them when ``query`` terminates for any reason."""
    resources = stack.pop_all()

    def await_and_release() -> None:
        with resources, suppress(
            StreamingQueryException
        ):  # The caller sees failures when it awaits the query
            while not query.awaitTermination(1):
                if not threading.main_thread().is_alive():
                    query.stop()

    threading.Thread(target=await_and_release, name=f"release-{query.runId}").start()
    return query
