"""Export the feed for downstream teams: indicators as JSON Lines, URLs and payloads as CSV."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from watchfloor.feed.indicators import FEED_TYPES, deduplicate_indicators
from watchfloor.feed.records import (
    parse_records,
    parse_records_of_kind,
    filter_rejected,
    extract_served_payloads,
    with_rejection_reason,
)
from watchfloor.functions.sql import create_literal_df, to_columns
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ordered import top_n
from watchfloor.operators.reduce import last_per_key
from watchfloor.session import checkpoint, run_concurrently, stage
from watchfloor.sources.files import read_json_lines, write_csv, write_json_lines
from watchfloor.sources.versions import VersionStore

log = logging.getLogger(__name__)

# Read file_size as a string because other producers of these files quote it.
_INDICATOR_SCHEMA = (
    "indicator_type string, indicator string, host string, url_status string, threat string, tags array<string>, "
    "date_added string, reporter string, source_ref string, file_type string, file_size string, signature string, "
    "linked_url string"
)

# The parsed-record columns needed to write a release.
_RELEASE_COLUMNS = (
    "record_id",
    "kind",
    "named",
    "reason",
    "payload",
    "struct(url.host, url.url_status, url.threat, url.tags, url.date_added, url.reporter, url.reference) AS url",
    "struct(url_detail.url) AS url_detail",
    *(
        f"if(reason IS NULL, NULL, {column}) AS {column}"
        for column in ("pulled_at", "body")
    ),
)


@dataclass(frozen=True)
class FeedRelease:
    """A published set of feed files: its path, the written indicators and the row counts."""

    path: str
    indicators: DataFrame
    rows_per_type: dict[str, int]
    rows_per_file: dict[str, int]


def publish_feed(
    records: DataFrame, output_dir: str, num_partitions: int | None = None
) -> FeedRelease:
    """Publish ``indicators``, ``payloads``, ``quarantine`` and ``counts`` as the next version of ``output_dir``.

    The release atomically replaces the previous one once all its files are written. Records are read and parsed
    once for all outputs, and rows are counted during the write. Parsing is much slower than reading, so set
    ``num_partitions`` to increase parallelism when the input has few files. By default it is not repartitioned.
    """
    spark = records.sparkSession
    input_df = (
        records.repartition(num_partitions, "record_id") if num_partitions else records
    )
    parsed_df = stage(
        with_rejection_reason(parse_records(input_df)).selectExpr(*_RELEASE_COLUMNS)
    )
    outputs = {
        "indicators": (deduplicate_indicators(parsed_df), write_json_lines),
        "payloads": (
            parsed_df.where("payload IS NOT NULL").select("record_id", "payload.*"),
            write_csv,
        ),
        "quarantine": (filter_rejected(parsed_df), write_json_lines),
    }
    rows_per_type, rows_per_file = {}, {}

    def write_output(path: str, name: str) -> dict[str, int]:
        df, write = outputs[name]
        feed_types = FEED_TYPES if name == "indicators" else ()
        count_exprs = to_columns(
            "count(*) AS total",
            *(f"count_if(indicator_type = '{kind}') AS {kind}" for kind in feed_types),
        )
        observation = Observation()
        write(df.observe(observation, *count_exprs), f"{path}/{name}")
        return observation.get

    def write_release(path: str) -> None:
        output_metrics = dict(
            zip(
                outputs,
                run_concurrently(
                    spark, (partial(write_output, path, name) for name in outputs)
                ),
            )
        )
        rows_per_type.update(
            {kind: output_metrics["indicators"][kind] for kind in FEED_TYPES}
        )
        rows_per_file.update(
            {name: metrics["total"] for name, metrics in output_metrics.items()}
        )
        counts = [{"rows_per_type": rows_per_type, "rows_per_file": rows_per_file}]
        schema = "rows_per_type map<string, bigint>, rows_per_file map<string, bigint>"
        write_json_lines(create_literal_df(spark, counts, schema), f"{path}/counts")

    path = VersionStore(spark, output_dir).publish(write_release)
    log.info("published the feed in %s: %s, %s", path, rows_per_file, rows_per_type)
    return FeedRelease(
        path,
        read_published_indicators(spark, f"{path}/indicators"),
        rows_per_type,
        rows_per_file,
    )


def read_published_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Read indicators from JSON Lines files, such as the ``indicators`` directory of a release."""
    df = read_json_lines(spark, path, _INDICATOR_SCHEMA)
    return df.withColumn("file_size", expr("try_cast(file_size AS bigint)"))


def publish_urls(records: DataFrame, output_dir: str) -> DataFrame:
    """Publish the result of :func:`flatten_url_records` as CSV in the next version of ``output_dir`` and return it."""
    urls = checkpoint(flatten_url_records(records))
    VersionStore(records.sparkSession, output_dir).publish(partial(write_csv, urls))
    return urls


def get_latest_url_payloads(records: DataFrame) -> DataFrame:
    """Return ``(url, payloads)`` from the latest non-empty detail lookup for each URL."""
    return last_per_key(extract_served_payloads(records), ["url"], ["record_id"]).drop(
        "record_id"
    )


def flatten_url_records(records: DataFrame) -> DataFrame:
    """Flatten every parseable URL record, with its tags and payload hashes as pipe-delimited strings."""
    payload_hashes = get_latest_url_payloads(records).selectExpr(
        "url",
        "array_join(array_remove(payloads.response_md5, ''), '|') AS linked_md5",
        "array_join(array_remove(payloads.response_sha256, ''), '|') AS linked_sha256",
    )
    urls = parse_records_of_kind(records, "url").drop("pulled_at", "kind", "body")
    urls = urls.withColumn("tags", concat_ws("|", "tags"))
    return lookup_join(urls, payload_hashes, ["url"]).fillna(
        "", ["linked_md5", "linked_sha256"]
    )


def sample_feed(records: DataFrame, limit_per_kind: int) -> DataFrame:
    """Return the first ``limit_per_kind`` parseable records of each kind (URL and payload), in feed order."""
    kinds = ("url", "payload")
    urls, payloads = run_concurrently(
        records.sparkSession,
        (
            partial(_first_valid_records, records, kind, limit_per_kind)
            for kind in kinds
        ),
    )
    return urls.unionByName(payloads).selectExpr(
        "kind", "position", "record_id", "body"
    )


def _first_valid_records(records: DataFrame, kind: str, count: int) -> DataFrame:
    """Return the first ``count`` valid records, falling back to a full scan if the lowest IDs yield too few."""
    first_ids = (
        records.where(f"kind = '{kind}'")
        .select("record_id")
        .orderBy("record_id")
        .limit(2 * count)
    )
    cutoff = first_ids.selectExpr("max(record_id)").first()[0]
    candidates = parse_records_of_kind(
        records.where(col("record_id") <= lit(cutoff)), kind
    )
    if candidates.count() < count:
        candidates = parse_records_of_kind(records, kind)
    return top_n(
        candidates.selectExpr("kind", "record_id", "body"), ["record_id"], count
    )
