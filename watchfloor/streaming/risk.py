"""Streaming jobs that track current risk and signal bursts per account."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchfloor.functions.measures import finite_or_null
from watchfloor.functions.sql import to_columns
from watchfloor.functions.times import period_start
from watchfloor.sources.warehouse import Warehouse
from watchfloor.streaming.landing import LandingConfig
from watchfloor.tools.accounts import latest_scores

# A burst is at least this many signals for one account within one triage interval.
MIN_BURST_SIGNALS = 3
BURST_WINDOW_SECONDS = 15 * 60


def start_current_risk(
    warehouse: Warehouse, landing: LandingConfig
) -> list[StreamingQuery]:
    """Maintain each account's latest score in ``current_risk``. Backfilled older scores have no effect."""
    scores = landing.read(warehouse.spark, "account_risk_scores")
    latest = latest_scores(
        scores, "score_id", "score_date", "risk_score", "risk_band", "top_signal"
    )
    return [landing.keep_current(warehouse, "current_risk", latest)]


def start_signal_bursts(
    warehouse: Warehouse, landing: LandingConfig
) -> list[StreamingQuery]:
    """Maintain ``signal_bursts``, counting each signal once no matter how late it or its duplicates arrive."""
    return [
        landing.keep_current(
            warehouse,
            "signal_bursts",
            detect_bursts(landing.read(warehouse.spark, "risk_signals")),
        )
    ]


def detect_bursts(signals: DataFrame) -> DataFrame:
    """Return each account's windows that meet the burst threshold, with their distinct type count and maximum value.

    Signals are deduplicated by ID before grouping, which spreads a high-volume account's IDs across all tasks. Spark's
    stateful deduplication has no map-side step, so each task first drops local duplicates before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    windowed = signals.dropna(subset=["account_id", "observed_at"]).selectExpr(
        "signal_id",
        "account_id",
        f"{period_start('observed_at', BURST_WINDOW_SECONDS)} AS window_start",
        "signal_type",
        f"{finite_or_null('signal_value')} AS value",
    )
    agg_exprs = to_columns(
        "count(*) AS signals",
        "bigint(size(collect_set(signal_type))) AS signal_types",
        "max(value) AS max_value",
    )
    deduped = windowed.mapInArrow(deduplicate_batches, windowed.schema).dropDuplicates(
        ["signal_id"]
    )
    window_stats = deduped.groupBy("window_start", "account_id").agg(*agg_exprs)
    return window_stats.where(f"signals >= {MIN_BURST_SIGNALS}")
