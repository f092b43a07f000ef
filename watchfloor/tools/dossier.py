"""Combine all five tools into a dossier per artifact: verdict, attribution, exposure and account status."""

from pyspark.sql import DataFrame

from watchfloor.functions.measures import is_severe
from watchfloor.functions.sql import to_columns
from watchfloor.operators.joins import (
    Keys,
    aggregate_for_keys,
    is_broadcastable,
    distinct_keys,
    lookup_join,
    narrow,
)
from watchfloor.session import stage
from watchfloor.sources.schemas import Tables
from watchfloor.tools.accounts import get_account_actions, get_account_risk
from watchfloor.tools.indicators import enrich_indicator, pivot_indicator

_ACCOUNT_TABLES = ("accounts", "account_risk_scores", "account_actions")


def build_dossiers(tables: Tables, artifacts: Keys) -> DataFrame:
    """Build one dossier row per artifact. Exposed accounts are counted rather than listed to keep row size bounded."""
    if not is_broadcastable(artifacts):
        artifacts = stage(distinct_keys(artifacts.sparkSession, artifacts, "artifact"))
    verdicts = enrich_indicator(tables, artifacts).selectExpr(
        "indicator AS indicator_value", "query_status", "family"
    )
    attribution = pivot_indicator(tables, artifacts).selectExpr(
        "lookup_key AS indicator_value", "campaign_id", "actor_name", "sibling_count"
    )
    sightings = (
        tables["incidents"]
        .where("account_id IS NOT NULL")
        .select("indicator_value", "account_id")
    )
    exposures = stage(
        aggregate_for_keys(sightings, "indicator_value", artifacts, DataFrame.distinct)
    )
    filtered_tables = {
        name: narrow(tables[name], exposures, ["account_id"])
        for name in _ACCOUNT_TABLES
    }
    actioned = (
        get_account_actions(filtered_tables)
        .select("account_id")
        .distinct()
        .selectExpr("*", "true AS actioned")
    )
    exposure_stats = (
        lookup_join(
            exposures,
            get_account_risk(filtered_tables).join(actioned, "account_id", "full"),
            ["account_id"],
        )
        .groupBy("indicator_value")
        .agg(
            *to_columns(
                "count(*) AS exposed_accounts",
                f"count_if({is_severe('risk_band')}) AS high_risk_accounts",
                "max(risk_score) AS max_risk_score",
                "count_if(actioned) AS actioned_accounts",
            )
        )
    )
    dossiers = verdicts.join(attribution, "indicator_value", "left").join(
        exposure_stats, "indicator_value", "left"
    )
    return dossiers.fillna(
        0, ["exposed_accounts", "high_risk_accounts", "actioned_accounts"]
    )
