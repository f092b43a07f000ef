"""Maintain a register of every indicator seen in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchfloor.feed.records import parse_records, get_rejected_records
from watchfloor.functions.sql import to_columns
from watchfloor.sources.warehouse import Warehouse
from watchfloor.streaming.landing import LandingConfig


def aggregate_sightings(records_df: DataFrame) -> DataFrame:
    """Return the record count, first record ID, and first and last pull times for each indicator."""
    # Deduplicate as strings: Spark uses hashing for string arrays, but pairwise comparison for struct arrays.
    indicator_keys_expr = "array_distinct(transform(named, entry -> concat(entry.indicator_type, ':', entry.indicator)))"
    return (
        parse_records(records_df)
        .selectExpr("record_id", "pulled_at", f"explode({indicator_keys_expr}) AS name")
        .selectExpr(
            "*",
            "split(name, ':', 2)[0] AS indicator_type",
            "split(name, ':', 2)[1] AS indicator",
        )
        .groupBy("indicator_type", "indicator")
        .agg(
            *to_columns(
                "count(*) AS sightings",
                "min(record_id) AS first_record_id",
                "min(pulled_at) AS first_pulled_at",
                "max(pulled_at) AS last_pulled_at",
            )
        )
    )


def start_feed_register(
    warehouse: Warehouse, landing: LandingConfig
) -> list[StreamingQuery]:
    """Start the queries that keep ``feed_register`` up to date and quarantine records with no indicators."""
    records_df = landing.read(warehouse.spark, "feed_records")

    def quarantine_batch(rejected_df: DataFrame, batch: str) -> None:
        warehouse.append("quarantined_feed_records", rejected_df, batch)

    return [
        landing.keep_current(
            warehouse, "feed_register", aggregate_sightings(records_df)
        ),
        landing.start(
            warehouse, "quarantine", get_rejected_records(records_df), quarantine_batch
        ),
    ]
