"""Entry points that run the feed jobs on a directory of tables. Writes go to a private working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feed import exports, hunting, merge
from watchfloor.feed.indicators import (
    TYPING_INPUT_COLUMNS,
    extract_indicators,
    classify_indicators,
)
from watchfloor.feed.records import get_rejected_records
from watchfloor.feed.statuses import upsert_url_statuses
from watchfloor.functions.sql import to_columns
from watchfloor.sources.schemas import TABLES
from watchfloor.sources.warehouse import Warehouse

# The date of the pull, used as the default for feed entries without a parseable date.
PULL_DATE = date(2026, 6, 11)


def feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the feed files and return the indicators as written: one typed row per URL, host and hash.

    Parsing uses one task per shuffle partition, regardless of the number of input files.
    """
    warehouse = Warehouse.trial(spark, sf_dir)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return exports.publish_feed(
        warehouse["feed_records"], warehouse.folder("feed_files"), num_partitions
    ).indicators


def feed_indicator_typing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed indicator with its internal type, malware family, date and active flag."""
    return _load_typed_indicators(Warehouse.reading(spark, sf_dir)).selectExpr(
        "feed_type",
        "indicator_value",
        "indicator_type",
        "family",
        "seen_date",
        "is_active",
    )


def feed_indicator_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a pull's total and active indicator counts and date range per feed type and malware family."""
    aggregations = to_columns(
        "count(*) AS indicators",
        "count_if(is_active) AS active",
        "min(seen_date) AS first_seen",
        "max(seen_date) AS last_seen",
    )
    return (
        _load_typed_indicators(Warehouse.reading(spark, sf_dir))
        .groupBy("feed_type", "family")
        .agg(*aggregations)
    )


def feed_family_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one campaign per malware family in the feed, continuing the campaign ID sequence."""
    tables = Warehouse.reading(spark, sf_dir)
    families = merge.build_family_campaigns(
        _load_typed_indicators(tables), tables["campaigns"]
    )
    return families.selectExpr(
        "family", "campaign_id", "campaign_name", "status", "indicators"
    )


def feed_verdict_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the verdict rows that merging the pull would add, with the IDs it would assign."""
    tables = Warehouse.reading(spark, sf_dir)
    typed = classify_indicators(extract_indicators(tables["feed_records"]), PULL_DATE)
    verdicts = merge.with_verdicts(merge.new_indicators(typed, tables))
    return verdicts.selectExpr(*TABLES["indicator_intel"].schema.names)


def feed_merge_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the pull into indicators, verdicts and campaigns, and return the whole indicator table."""
    warehouse = Warehouse.trial(spark, sf_dir)
    merge.merge_feed(
        warehouse, extract_indicators(warehouse["feed_records"]), PULL_DATE
    )
    return warehouse["indicators"]


def feed_url_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the feed's URL records as CSV, each with the hashes of the payloads it served."""
    warehouse = Warehouse.trial(spark, sf_dir)
    return exports.publish_urls(
        warehouse["feed_records"], warehouse.folder("feed_urls")
    )


def feed_url_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest payloads served by each URL, one row per URL and payload."""
    url_payloads = exports.get_latest_url_payloads(
        Warehouse.reading(spark, sf_dir)["feed_records"]
    )
    return url_payloads.selectExpr(
        "url", "posexplode(payloads) AS (place, payload)"
    ).selectExpr(
        "url",
        "place + 1 AS position",
        "payload.response_md5 AS md5",
        "payload.response_sha256 AS sha256",
        "payload.file_type",
        "payload.signature",
    )


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine records that yield no indicator, keeping their raw body, and return their rejection reasons."""
    warehouse = Warehouse.trial(spark, sf_dir)
    rejected = warehouse.replace(
        "quarantined_feed_records", get_rejected_records(warehouse["feed_records"])
    )
    return rejected.selectExpr("record_id", "kind", "reason")


def feed_status_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the online status of malicious URLs and return the change for each URL."""
    warehouse = Warehouse.trial(spark, sf_dir)
    return upsert_url_statuses(warehouse, warehouse["feed_records"])


def feed_snapshot_sample(
    spark: SparkSession, sf_dir: str, limit_per_kind: int = 1_000
) -> DataFrame:
    """Return the feed's first URL records and first payload records as a bounded sample for sharing or testing."""
    return exports.sample_feed(
        Warehouse.reading(spark, sf_dir)["feed_records"], limit_per_kind
    )


def feed_retro_hunt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return past and open incidents whose artifact is newly identified as malicious."""
    tables = Warehouse.reading(spark, sf_dir)
    return hunting.retro_hunt(_load_typed_indicators(tables), tables)


def infrastructure_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every feed host to a cluster based on shared malware payloads."""
    return hunting.cluster_hosts(Warehouse.reading(spark, sf_dir)["feed_records"])


def _load_typed_indicators(tables: Warehouse) -> DataFrame:
    return classify_indicators(
        extract_indicators(tables["feed_records"], TYPING_INPUT_COLUMNS), PULL_DATE
    )
