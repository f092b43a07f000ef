"""Merge a feed pull into the indicator, verdict and campaign tables."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feed.indicators import classify_indicators
from watchfloor.functions.sql import to_columns
from watchfloor.functions.text import sequence_id, extract_sequence_number
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ordered import SortOrder, number_rows
from watchfloor.session import checkpoint, run_concurrently, stage
from watchfloor.sources.schemas import Tables
from watchfloor.sources.warehouse import Warehouse, new_batch_name

# Metadata assigned to indicators from the public feed.
FEED_SOURCE = "Public feed"
FEED_SHARING_LEVEL = "TLP:CLEAR"
FEED_SENSITIVITY = "public"
FEED_CONFIDENCE = range(80, 96)

_STAGING_TABLE = "staged_feed_indicators"


@dataclass(frozen=True)
class IdSequence:
    """A sequence of IDs, each a prefix followed by a number padded to at least ``width`` digits."""

    column: str
    prefix: str
    width: int

    def extend(
        self, existing: DataFrame, new_rows: DataFrame, order: SortOrder
    ) -> DataFrame:
        """Assign consecutive IDs to ``new_rows``, sorted by ``order``, starting after the highest ID in ``existing``."""
        max_sequence = existing.selectExpr(
            f"coalesce(max({extract_sequence_number(self.column, self.prefix)}), 0)"
        ).scalar()
        id_expr = sequence_id(self.prefix, "_highest + position", self.width)
        numbered = number_rows(new_rows, order).withColumn("_highest", max_sequence)
        return numbered.selectExpr(
            f"{id_expr} AS {self.column}", "* EXCEPT (position, _highest)"
        )


INDICATOR_IDS = IdSequence("indicator_id", "IOC-", 6)
CAMPAIGN_IDS = IdSequence("campaign_id", "CMP-", 4)


def build_family_campaigns(typed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build one campaign per malware family. ``is_new`` is false if its name already exists in ``campaigns``."""
    families = typed.groupBy("family").agg(
        *to_columns("count(*) AS indicators", "min(seen_date) AS start_date")
    )
    families = families.selectExpr(
        "*",
        "concat('Feed ', family, ' distribution') AS campaign_name",
        "'active' AS status",
    )
    ids_by_name = campaigns.groupBy("campaign_name").agg(
        F.expr("min(campaign_id) AS campaign_id")
    )
    families = checkpoint(
        families.join(ids_by_name, "campaign_name", "left").selectExpr(
            "*", "campaign_id IS NULL AS is_new"
        )
    )
    new_campaigns = CAMPAIGN_IDS.extend(
        campaigns, families.where("is_new").drop("campaign_id"), ["family"]
    )
    return new_campaigns.unionByName(families.where("NOT is_new"))


def new_indicators(typed: DataFrame, tables: Tables) -> DataFrame:
    """Return the typed feed indicators that have no verdict yet, each with the next available ``indicator_id``."""
    join_keys = ["feed_type", "indicator_value"]
    unmatched = typed.join(
        tables["indicator_intel"].select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return INDICATOR_IDS.extend(tables["indicators"], unmatched, join_keys)


def with_verdicts(indicators: DataFrame) -> DataFrame:
    """Add the verdict table's columns to typed feed indicators, converting empty strings to null."""
    column_exprs = {
        "host": "if(feed_type = 'host', indicator_value, host)",
        "url_status": "url_status",
        "threat": "threat",
        "tags": "array_join(tags, ';')",
        "payload_file_type": "file_type",
        "payload_md5": "if(feed_type = 'md5', indicator_value, NULL)",
        "payload_sha256": "if(feed_type = 'sha256', indicator_value, NULL)",
        "feed_reference": "coalesce(nullif(source_ref, ''), linked_url)",
        "date_added": "string(seen_date)",
    }
    return indicators.withColumns(
        {name: F.expr(f"nullif({expr}, '')") for name, expr in column_exprs.items()}
    )


def merge_feed(warehouse: Warehouse, indicators: DataFrame, pull_date: date) -> None:
    """Insert a pull's new ``indicators``, along with their verdicts and malware family campaigns.

    ``indicators`` come from ``extract_indicators`` or from a published release.

    New rows are staged with their IDs before any are appended, and both appends use the staged batch's name.
    An interrupted run is therefore completed by the next one with the same IDs. The merge is idempotent:
    merging the same pull again adds nothing.
    """
    _apply_staged(warehouse)
    typed = stage(classify_indicators(indicators, pull_date))

    def append_new_campaigns() -> DataFrame:
        campaigns = warehouse["campaigns"]
        families = build_family_campaigns(typed, campaigns)
        new_campaigns = families.where("is_new").selectExpr(
            "campaign_id", "campaign_name", "status", "start_date"
        )
        warehouse.append(
            "campaigns",
            campaigns.limit(0).unionByName(new_campaigns, allowMissingColumns=True),
        )
        return families.selectExpr("family", "campaign_id")

    families, new_rows = run_concurrently(
        warehouse.spark,
        [append_new_campaigns, partial(new_indicators, typed, warehouse)],
    )
    # The feed has no confidence scores. Hashing distributes them over the range and is deterministic across reruns.
    confidence = f"{FEED_CONFIDENCE.start} + pmod(xxhash64(feed_type, indicator_value), {len(FEED_CONFIDENCE)})"
    staged = lookup_join(with_verdicts(new_rows), families, ["family"]).selectExpr(
        "*",
        f"{confidence} AS confidence",
        f"'{FEED_SHARING_LEVEL}' AS tlp",
        f"'{FEED_SOURCE}' AS source",
        f"'{FEED_SENSITIVITY}' AS source_sensitivity",
        "seen_date AS first_seen",
        "seen_date AS last_seen",
    )
    warehouse.replace(_STAGING_TABLE, staged, new_batch_name())
    _apply_staged(warehouse)


def _apply_staged(warehouse: Warehouse) -> None:
    for batch in (
        version.batch for version in warehouse.versions(_STAGING_TABLE) if version.batch
    ):
        staged = warehouse[_STAGING_TABLE]
        target_tables = ("indicators", "indicator_intel")
        run_concurrently(
            warehouse.spark,
            (partial(warehouse.append, name, staged, batch) for name in target_tables),
        )
        warehouse.clear(_STAGING_TABLE)
