"""Tools keyed by indicator: verdict lookup, attribution and blast radius."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from watchfloor.functions.sql import to_columns
from watchfloor.operators.joins import (
    Keys,
    aggregate_for_keys,
    distinct_keys,
    index_by_any,
    lookup_join,
    build_conditional_prefilter,
)
from watchfloor.sources.schemas import Tables
from watchfloor.tools.accounts import latest_scores

# Verdict columns to match artifacts against. The internal ID is excluded because an external feed would not have it.
ARTIFACT_COLUMNS = ("indicator_value", "payload_md5", "payload_sha256")

# Verdict columns included in enrichment output.
VERDICT_COLUMNS = ("threat", "url_status", "tags", "family")

# Maximum number of siblings listed in a pivot result. The sibling count is not capped.
MAX_SIBLINGS = 8


def verdicts_by_artifact(
    intel: DataFrame, *columns: str, artifacts: Keys | None = None
) -> DataFrame:
    """Return ``indicator_id`` and ``columns`` from the first matching verdict for each known ``artifact``."""
    projected = intel.selectExpr(
        *dict.fromkeys(("indicator_id", *columns, *ARTIFACT_COLUMNS))
    )
    index = index_by_any(
        projected, ARTIFACT_COLUMNS, "artifact", ["indicator_id"], artifacts
    )
    return index.where("artifact <> ''").selectExpr(
        "artifact", "indicator_id", *columns
    )


def enrich_indicator(tables: Tables, artifacts: Keys) -> DataFrame:
    """Return exactly one verdict row per artifact, with status 'ok' if it is in the feed and 'no_results' otherwise."""
    return enrich_from_verdicts(
        verdicts_by_artifact(
            tables["indicator_intel"], *VERDICT_COLUMNS, artifacts=artifacts
        ),
        artifacts,
    )


def enrich_from_verdicts(verdicts: DataFrame, artifacts: Keys) -> DataFrame:
    """Compute the :func:`enrich_indicator` result from the output of :func:`verdicts_by_artifact`."""
    return (
        distinct_keys(verdicts.sparkSession, artifacts, "artifact")
        .join(verdicts, "artifact", "left")
        .selectExpr(
            "artifact AS indicator",
            "if(indicator_id IS NULL, 'no_results', 'ok') AS query_status",
            *VERDICT_COLUMNS,
            "indicator_id",
        )
    )


def pivot_indicator(tables: Tables, lookup_keys: Keys | None = None) -> DataFrame:
    """Look up the campaign, actor, verdict and sibling indicators for each indicator value or ID.

    Avoids a pairwise self-join of siblings: the count is the campaign size minus the rows with the same value, and
    the listed values come from a bounded array computed once per campaign.
    """
    indicators = tables["indicators"].selectExpr(
        "indicator_id", "indicator_value", "indicator_type", "campaign_id"
    )
    matches = index_by_any(
        indicators,
        ["indicator_value", "indicator_id"],
        "lookup_key",
        ["indicator_id"],
        lookup_keys,
    )
    prefilter = build_conditional_prefilter(lookup_keys, matches)
    campaign_indicators = prefilter(
        indicators.where("campaign_id IS NOT NULL AND indicator_value IS NOT NULL"),
        "campaign_id",
    )
    value_counts = campaign_indicators.groupBy("campaign_id", "indicator_value").agg(
        expr("count(*) AS copies")
    )
    campaigns = prefilter(tables["campaigns"], "campaign_id").selectExpr(
        "campaign_id",
        "campaign_name",
        "severity AS campaign_severity",
        "actor_id",
        "actor.actor_name",
        "actor.aliases AS actor_aliases",
    )
    verdicts = prefilter(tables["indicator_intel"], "indicator_id").selectExpr(
        "indicator_id", "family", "threat", "tags"
    )

    matches = lookup_join(
        matches.join(verdicts, "indicator_id", "left"),
        value_counts,
        ["campaign_id", "indicator_value"],
    )
    matches = lookup_join(
        matches,
        campaigns.join(_campaign_summaries(value_counts), "campaign_id", "full"),
        ["campaign_id"],
    )
    return matches.selectExpr(
        "lookup_key",
        "indicator_value",
        "indicator_type",
        *campaigns.columns,
        "family",
        "threat",
        "tags",
        "coalesce(campaign_size - copies, 0) AS sibling_count",
        f"""coalesce(slice(array_remove(first_values, indicator_value), 1, {MAX_SIBLINGS}), array())
            AS sibling_indicators""",
    )


def _campaign_summaries(value_counts: DataFrame) -> DataFrame:
    """Return each campaign's size and enough of its lowest values to fill a sibling list with any one excluded."""
    # Spark applies the rank filter map-side, so only each task's top-ranked values are shuffled.
    rank_expr = (
        "row_number() OVER (PARTITION BY campaign_id ORDER BY indicator_value) AS place"
    )
    repeat_expr = f"array_repeat(indicator_value, int(least(copies, {MAX_SIBLINGS})))"
    first_values = (
        value_counts.selectExpr("*", rank_expr)
        .where(f"place <= {MAX_SIBLINGS + 1}")
        .groupBy("campaign_id")
        .agg(expr(f"sort_array(flatten(collect_list({repeat_expr}))) AS first_values"))
    )
    return first_values.join(
        value_counts.groupBy("campaign_id").agg(expr("sum(copies) AS campaign_size")),
        "campaign_id",
    )


def blast_radius(tables: Tables, values: Keys | None = None) -> DataFrame:
    """Return the accounts with incidents for each indicator value, with their segment and current risk band."""

    def count_hits(incidents: DataFrame) -> DataFrame:
        agg_exprs = to_columns("count(*) AS hits", "max(created_at) AS last_seen")
        return incidents.groupBy("indicator_value", "account_id").agg(*agg_exprs)

    incidents = tables["incidents"].where("indicator_value IS NOT NULL")
    hit_counts = aggregate_for_keys(incidents, "indicator_value", values, count_hits)
    prefilter = build_conditional_prefilter(values, hit_counts)
    segments = prefilter(tables["accounts"], "account_id").selectExpr(
        "account_id", "segment"
    )
    bands = latest_scores(
        prefilter(tables["account_risk_scores"], "account_id"), "risk_band"
    )
    profiles = segments.join(bands, "account_id", "full")
    exposures = lookup_join(hit_counts, profiles, ["account_id"]).selectExpr(
        "indicator_value", "account_id", "segment", "risk_band", "hits", "last_seen"
    )
    return (
        exposures.orderBy(desc("hits"), "account_id")
        if isinstance(values, str)
        else exposures
    )
