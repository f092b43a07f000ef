"""Build case files: incidents joined with their latest recommendation, feed verdict and current account risk."""

from pyspark.sql import DataFrame

from watchfloor.cases.evidence import EVIDENCE_ROW_COUNTS
from watchfloor.functions.sql import with_columns_evaluated_once
from watchfloor.functions.times import descending_time_key
from watchfloor.operators.joins import (
    Keys,
    lookup_join,
    lookup_join_many,
    filter_by_keys,
)
from watchfloor.operators.reduce import first_per_key
from watchfloor.sources.schemas import Tables
from watchfloor.tools.accounts import latest_scores

RECOMMENDATION_COLUMNS = (
    "matched_rule_id",
    "recommended_play",
    "rationale",
    "recommended_at",
)
VERDICT_COLUMNS = (
    "family",
    "threat",
    "tags",
    "url_status",
    "feed_type",
    "host",
    "feed_reference",
)


def get_latest_recommendations(
    recommendations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the latest recommendation for each incident, breaking ties by smallest ID."""
    projected = recommendations.selectExpr(
        "incident_id", "recommendation_id", *RECOMMENDATION_COLUMNS, *extra_columns
    )
    return first_per_key(
        projected,
        ["incident_id"],
        [descending_time_key("recommended_at"), "recommendation_id"],
    )


def with_evidence_summary(recommendations: DataFrame) -> DataFrame:
    """Add ``evidence_tools`` and ``evidence_rows``, treating malformed evidence as empty."""
    row_counts = with_columns_evaluated_once(
        recommendations, _lengths=f"coalesce({EVIDENCE_ROW_COUNTS}, map())"
    )
    return row_counts.selectExpr(
        "* EXCEPT (_lengths)",
        "sort_array(array_distinct(map_keys(_lengths))) AS evidence_tools",
        "aggregate(array_compact(map_values(_lengths)), 0L, (total, length) -> total + length) AS evidence_rows",
    )


def get_feed_verdicts(
    tables: Tables, indicator_values: Keys | None = None
) -> DataFrame:
    """Return the first verdict by ID for each indicator value. Unlike enrichment, this does not match on hashes."""
    verdicts = tables["indicator_intel"].selectExpr(
        "indicator_value", "indicator_id", *VERDICT_COLUMNS
    )
    deduplicated = first_per_key(verdicts, ["indicator_value"], ["indicator_id"]).drop(
        "indicator_id"
    )
    return filter_by_keys(deduplicated, "indicator_value", indicator_values)


def build_risk_cards(tables: Tables, account_ids: Keys | None = None) -> DataFrame:
    """Return each account with its latest score, or with nulls if it has never been scored."""
    accounts = tables["accounts"].selectExpr(
        "account_id", "customer_name", "segment", "plan_tier", "region", "status"
    )
    scores = latest_scores(
        tables["account_risk_scores"],
        "risk_score",
        "risk_band",
        "score_date",
        "top_signal",
    )
    return filter_by_keys(accounts, "account_id", account_ids).join(
        scores, "account_id", "left"
    )


def build_case_files(tables: Tables, incident_ids: Keys | None = None) -> DataFrame:
    """Build one case file row per incident. Sections with no matching data are null."""
    incidents = filter_by_keys(tables["incidents"], "incident_id", incident_ids).drop(
        "indicator_type"
    )
    indicator_value = account_id = None
    if isinstance(incident_ids, str):
        # For a single incident, collect its join keys so the other sections become filtered scans.
        join_keys = incidents.selectExpr(
            "coalesce(indicator_value, '')", "coalesce(account_id, '')"
        ).first()
        indicator_value, account_id = join_keys or ("", "")
    recommendations = get_latest_recommendations(tables["triage_recommendations"]).drop(
        "recommendation_id"
    )
    verdicts = get_feed_verdicts(tables, indicator_value)
    risk_cards = build_risk_cards(tables, account_id).withColumnRenamed(
        "status", "account_status"
    )
    if incident_ids is None:
        lookups = {
            "incident_id": recommendations,
            "indicator_value": verdicts,
            "account_id": risk_cards,
        }
        return lookup_join_many(incidents, lookups, together="account_id")
    case_files = lookup_join(
        incidents.join(recommendations, "incident_id", "left"),
        verdicts,
        ["indicator_value"],
    )
    return lookup_join(case_files, risk_cards, ["account_id"])
