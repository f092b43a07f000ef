"""Reports on campaigns, threat actors and target sectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from watchfloor.analytics.relations import join_tables
from watchfloor.functions.measures import (
    ACTIVE_ACTOR,
    SEVERE_ACTIVE_CAMPAIGN,
    technique_count,
)
from watchfloor.functions.sql import create_literal_df, to_columns
from watchfloor.governance.views import build_safe_view
from watchfloor.operators.joins import (
    lookup_join,
    lookup_join_null_safe,
    filter_by_keys,
)
from watchfloor.operators.ordered import number_rows
from watchfloor.sources.schemas import Tables


def get_severe_campaigns(tables: Tables) -> DataFrame:
    """Return active high or critical campaigns from the safe view, ranked by severity in descending string order."""
    severe_campaigns = build_safe_view(tables, "threat_summary").where(
        SEVERE_ACTIVE_CAMPAIGN
    )
    return number_rows(severe_campaigns, [desc("severity"), "campaign_id"]).selectExpr(
        "int(position) AS position",
        "campaign_name",
        "actor_name",
        "target_sector",
        "severity",
        "status",
    )


def get_sector_actors(campaigns: DataFrame, sector: str) -> DataFrame:
    """Return the active actors that target a sector, with each of their campaigns against it."""
    sector_campaigns = filter_by_keys(campaigns, "target_sector", sector).where(
        ACTIVE_ACTOR
    )
    return sector_campaigns.selectExpr(
        "actor.actor_name",
        "actor.sophistication",
        "actor.motivation",
        "campaign_name",
        "severity",
    ).distinct()


def compute_sector_measures(tables: Tables) -> DataFrame:
    """Compute the shared measures per target sector. Indicators are pre-aggregated to avoid join fan-out."""
    active_counts = (
        tables["indicators"]
        .where("is_active")
        .groupBy("campaign_id")
        .agg(expr("count(*) AS indicators"))
    )
    return (
        tables["campaigns"]
        .join(active_counts, "campaign_id", "left")
        .groupBy("target_sector")
        .agg(
            *to_columns(
                "count(*) AS campaigns",
                f"count_if({SEVERE_ACTIVE_CAMPAIGN}) AS severe_active_campaigns",
                f"count(DISTINCT if({ACTIVE_ACTOR}, actor_id, NULL)) AS active_actors",
                f"avg({technique_count('mitre_ttps')}) AS avg_techniques",
                "coalesce(sum(indicators), 0) AS active_indicators",
            )
        )
    )


def compute_actor_footprints(tables: Tables) -> DataFrame:
    """Count each actor's campaigns, indicators, distinct indicator values and values shared with other actors.

    An extra row with a null actor covers unattributed campaigns and indicators.
    """
    actors = (
        join_tables(tables, "threat_actors")
        .select("threat_actors.*")
        .select("actor_id", "actor_name", "is_active")
    )
    null_actor = create_literal_df(
        actors.sparkSession,
        [{}],
        "actor_id string, actor_name string, is_active boolean",
    )
    campaigns = join_tables(tables, "campaigns", "threat_actors").groupBy(
        "threat_actors.actor_id"
    )
    indicator_values = (
        join_tables(tables, "indicators", "threat_actors")
        .groupBy("threat_actors.actor_id", "indicators.indicator_value")
        .agg(
            *to_columns("count(*) AS copies", "max(indicators.last_seen) AS last_seen")
        )
    )
    actor_counts = indicator_values.groupBy("indicator_value").agg(
        expr("count(actor_id) AS holders")
    )
    measures = (
        lookup_join(indicator_values, actor_counts, ["indicator_value"])
        .groupBy("actor_id")
        .agg(
            *to_columns(
                "sum(copies) AS indicators",
                "count(indicator_value) AS indicator_values",
                "count_if(holders > 1) AS shared_values",
                "max(last_seen) AS last_seen",
            )
        )
    )
    df = lookup_join_null_safe(
        actors.union(null_actor),
        campaigns.agg(expr("count(*) AS campaigns")),
        ["actor_id"],
    )
    df = lookup_join_null_safe(df, measures, ["actor_id"]).fillna(0)
    return df.withColumn(
        "shared_values", expr("if(actor_id IS NULL, NULL, shared_values)")
    )
