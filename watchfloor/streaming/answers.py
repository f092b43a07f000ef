"""The static side of the triage stream: precomputed tool results for every argument, stored as bucketed tables.

Rerunning the tools for each micro-batch would scan their tables every few minutes. Instead, each tool runs once for
all keys, and its results are bucketed and sorted by argument. A batch then reads only the buckets for its own keys.
"""

import time
import uuid
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from watchfloor.operators.joins import BroadcastKeys, Keys, filter_by_keys
from watchfloor.plans.binding import with_plan_summary
from watchfloor.runbook.review import approved_rules, require_approved_rules
from watchfloor.session import scratch_space, run_concurrently
from watchfloor.sources.schemas import Tables
from watchfloor.sources.versions import StoragePath
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.indicators import (
    VERDICT_COLUMNS,
    enrich_indicator,
    enrich_from_verdicts,
    verdicts_by_artifact,
)
from watchfloor.tools.registry import TOOLS, Tool
from watchfloor.tools.sql_functions import TOOL_TABLES

# Above this many keys per bucket, bucket pruning skips almost nothing.
_KEYS_PER_BUCKET = 4


@dataclass(frozen=True)
class BucketedAnswers:
    """Serves precomputed tool results for triage. Tools without ``stored`` results run directly against ``tables``."""

    tables: Tables
    stored: Mapping[str, DataFrame]
    buckets: int

    @classmethod
    def build(
        cls, tables: Tables, names: Collection[str], folder: str, buckets: int
    ) -> "BucketedAnswers":
        """Run the named tools concurrently and store their results in new folders under ``folder``."""

        def materialize_results(tool: Tool) -> DataFrame:
            if (
                tool.run is enrich_indicator
            ):  # also returns rows for unknown artifacts, which cannot be precomputed
                rows = verdicts_by_artifact(tables["indicator_intel"], *VERDICT_COLUMNS)
                key = "artifact"
            else:
                rows, key = tool.run(tables, None), tool.key
            return bucketed(rows, key, buckets, f"{folder}/{tool.name}")

        jobs = (partial(materialize_results, TOOLS[name]) for name in names)
        return cls(
            tables,
            dict(zip(names, run_concurrently(tables["incidents"].sparkSession, jobs))),
            buckets,
        )

    def __call__(self, tool: Tool, keys: Keys) -> DataFrame:
        if tool.name not in self.stored:
            return tool.run(self.tables, keys)
        if isinstance(
            keys, BroadcastKeys
        ):  # Spark prunes buckets by literal values only
            key_rows = keys.values.take(_KEYS_PER_BUCKET * self.buckets + 1)
            keys = (
                [row[0] for row in key_rows]
                if len(key_rows) <= _KEYS_PER_BUCKET * self.buckets
                else keys
            )
        if tool.run is enrich_indicator:
            return enrich_from_verdicts(
                filter_by_keys(self.stored[tool.name], "artifact", keys), keys
            )
        return filter_by_keys(self.stored[tool.name], tool.key, keys)


class StaticSnapshot:
    """A snapshot of a stream's ``rules`` and their tool results (``answers``), kept in scratch space until closed.

    If ``buckets`` is 0, nothing is precomputed: the tools run per batch against the tables as of the last refresh.
    """

    def __init__(self, warehouse: Warehouse, buckets: int, max_age_seconds: float):
        self._warehouse = warehouse
        self._buckets = buckets
        self._max_age = max_age_seconds
        self._scratch = ExitStack()
        self._basis = None
        self._built = 0.0

    def refresh(self) -> None:
        """Rebuild the snapshot if it has expired, or if the runbook or the caller's privilege has changed.

        This ensures that no batch applies a withdrawn rule or bypasses a mask that now applies to the caller.
        """
        warehouse = self._warehouse
        cache_key = warehouse.versions("runbook_rules"), warehouse.caller.privileged
        if cache_key == self._basis and time.monotonic() - self._built <= self._max_age:
            return
        self.rules = warehouse["runbook_rules"]
        require_approved_rules(self.rules)
        called_tools_df = (
            with_plan_summary(approved_rules(self.rules))
            .selectExpr("explode(calls.tool)")
            .distinct()
        )
        tools_to_precompute = (
            [tool for (tool,) in called_tools_df.collect()] if self._buckets else []
        )
        self.close()
        folder = self._scratch.enter_context(scratch_space(warehouse.spark))
        tables = {name: warehouse[name] for name in TOOL_TABLES}
        self.answers = BucketedAnswers.build(
            tables, tools_to_precompute, folder, self._buckets
        )
        self._basis, self._built = cache_key, time.monotonic()

    def close(self) -> None:
        self._basis = None
        self._scratch.close()


def bucketed(rows: DataFrame, key: str, buckets: int, path: str) -> DataFrame:
    """Write ``rows`` as a bucketed table in the new folder ``path``, and return a DataFrame that reads it.

    Rows are partitioned by the same hash that assigns their bucket, so each bucket is one file, or several for hot keys.
    Spark stores bucketing metadata in the catalog, so the table is registered only until the DataFrame is resolved.
    """
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = (
        rows.hint("rebalance", buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.option("path", StoragePath(spark, path).absolute()).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
