"""Standard reports that run against a directory of tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from watchfloor.analytics import accounts, exposure, threats, timelines
from watchfloor.analytics.relations import Measure, summarise
from watchfloor.functions.measures import finite_or_null
from watchfloor.governance.policy import GUEST
from watchfloor.governance.views import build_safe_view
from watchfloor.operators.ordered import top_n
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.accounts import get_account_risk, latest_scores

# Actions taken at or after this timestamp count as recent.
RECENT_ACTION_CUTOFF = datetime(2026, 5, 12, tzinfo=UTC)


def latest_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest risk score for each account."""
    scores = Warehouse.reading(spark, sf_dir)["account_risk_scores"]
    return latest_scores(
        scores,
        "score_id",
        "score_date",
        "risk_score",
        "risk_band",
        "model_version",
        "top_signal",
    )


def top_risk_accounts(spark: SparkSession, sf_dir: str, limit: int = 10) -> DataFrame:
    """Return the accounts with the highest current risk scores."""
    current_risk = get_account_risk(Warehouse.reading(spark, sf_dir))
    return top_n(current_risk, [desc_nulls_last("risk_score"), "account_id"], limit)


def customer_action_history(
    spark: SparkSession, sf_dir: str, customer_label: str = "Customer-001024"
) -> DataFrame:
    """Return the actions taken on a customer and their reasons, newest first, as visible to support staff."""
    return accounts.get_action_history(
        Warehouse.reading(spark, sf_dir, GUEST), customer_label
    )


def common_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank protective action types by frequency."""
    return accounts.rank_action_types(
        Warehouse.reading(spark, sf_dir, GUEST)["account_actions"]
    )


def account_signal_history(
    spark: SparkSession, sf_dir: str, account_id: str = "ACC-001024"
) -> DataFrame:
    """Return the signals that contribute to an account's risk score, newest first."""
    return accounts.get_signal_history(
        Warehouse.reading(spark, sf_dir)["risk_signals"], account_id
    )


def signal_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate signal strength quantiles per signal type, for setting alert thresholds."""
    return accounts.estimate_signal_quantiles(
        Warehouse.reading(spark, sf_dir)["risk_signals"]
    )


def monthly_risk_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate risk scores by month and customer segment."""
    return accounts.compute_monthly_trend(Warehouse.reading(spark, sf_dir))


def unactioned_high_risk(
    spark: SparkSession, sf_dir: str, since: datetime = RECENT_ACTION_CUTOFF
) -> DataFrame:
    """Return accounts that are currently high risk but have no recent protective action."""
    return accounts.find_unactioned_accounts(Warehouse.reading(spark, sf_dir), since)


def recent_investigations(
    spark: SparkSession, sf_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most recently opened investigations from the safe view."""
    summaries = build_safe_view(
        Warehouse.reading(spark, sf_dir, GUEST), "investigation_summaries"
    )
    projected = summaries.selectExpr(
        "investigation_id", "title", "severity", "status", "summary", "opened_at"
    )
    return top_n(projected, [desc_nulls_last("opened_at"), "investigation_id"], limit)


def active_severe_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active campaigns with high or critical severity."""
    return threats.get_severe_campaigns(Warehouse.reading(spark, sf_dir, GUEST))


def actors_by_sector(
    spark: SparkSession, sf_dir: str, sector: str = "Financial Services"
) -> DataFrame:
    """Return the active threat actors that target a sector, with their campaigns."""
    return threats.get_sector_actors(
        Warehouse.reading(spark, sf_dir)["campaigns"], sector
    )


def sector_threat_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise severe active campaigns, active actors, techniques and active indicators per target sector."""
    return threats.compute_sector_measures(Warehouse.reading(spark, sf_dir))


def campaign_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each campaign's blast radius across all of its indicators."""
    return exposure.compute_campaign_reach(Warehouse.reading(spark, sf_dir))


def blast_radius_multi_hop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the blast radius of live malicious URLs, including all accounts connected through shared indicators."""
    return exposure.find_connected_accounts(Warehouse.reading(spark, sf_dir))


def indicator_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of accounts affected by each indicator, per month and overall."""
    return exposure.estimate_indicator_reach(
        Warehouse.reading(spark, sf_dir)["incidents"]
    )


def risk_at_incident_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the account's risk as of each incident, alongside its current risk."""
    tables = Warehouse.reading(spark, sf_dir)
    return timelines.join_as_of_and_current_risk(
        tables["incidents"], tables["account_risk_scores"]
    )


def signals_before_incident(
    spark: SparkSession, sf_dir: str, hours: int = 24
) -> DataFrame:
    """Summarise the account's signals in the ``hours`` before each incident."""
    tables = Warehouse.reading(spark, sf_dir)
    return timelines.count_preceding_signals(
        tables["incidents"], tables["risk_signals"], hours
    )


def recommendation_follow_through(
    spark: SparkSession, sf_dir: str, hours: int = 168
) -> DataFrame:
    """Report whether, and how quickly, each play recommended by triage was executed."""
    tables = Warehouse.reading(spark, sf_dir)
    return timelines.find_follow_up_actions(
        tables["triage_recommendations"], tables["account_actions"], hours
    )


def actor_footprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each actor's indicators, attributed through campaigns, and their overlap with other actors."""
    return threats.compute_actor_footprints(Warehouse.reading(spark, sf_dir))


def account_activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one profile per account from its signals, scores, actions and investigations."""
    return accounts.build_activity_profiles(Warehouse.reading(spark, sf_dir))


def signal_response_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate signal types and protective actions that occur on the same accounts, by customer segment."""
    measures = {
        "accounts": Measure("count", "accounts"),
        "signals": Measure("count", "risk_signals"),
        "mean_signal_value": Measure(
            "mean", "risk_signals", finite_or_null("signal_value")
        ),
        "actions": Measure("count", "account_actions"),
        "investigations": Measure("count", "investigations"),
    }
    group_by = [
        "accounts.segment",
        "risk_signals.signal_type",
        "account_actions.action_type",
    ]
    return summarise(Warehouse.reading(spark, sf_dir), group_by, measures)


def high_risk_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise all-time response activity for the accounts scored as high risk in each month and segment."""
    measures = {
        "accounts": Measure("count", "accounts"),
        "high_scores": Measure("count", "account_risk_scores"),
        "actioned_accounts": Measure("distinct", "account_actions", "account_id"),
        "actions": Measure("count", "account_actions"),
        "analysts": Measure("distinct", "investigations", "analyst"),
    }
    group_by = ["account_risk_scores.score_month", "accounts.segment"]
    return summarise(
        Warehouse.reading(spark, sf_dir),
        group_by,
        measures,
        {"account_risk_scores": "is_high_risk"},
    )


def live_threat_landscape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise active actors with active indicators by origin region and target sector."""
    measures = {
        "actors": Measure("count", "threat_actors"),
        "campaigns": Measure("count", "campaigns"),
        "severe_active_campaigns": Measure(
            "count", "campaigns", "if(is_severe_active, 1, NULL)"
        ),
        "mean_techniques": Measure("mean", "campaigns", "technique_count"),
        "live_values": Measure("distinct", "indicators", "indicator_value"),
    }
    group_by = ["threat_actors.origin_region", "campaigns.target_sector"]
    active_filters = dict.fromkeys(["threat_actors", "indicators"], "is_active")
    return summarise(
        Warehouse.reading(spark, sf_dir), group_by, measures, active_filters
    )


def narrative_indicator_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search incident narratives for known indicators to find unrecorded exposure."""
    tables = Warehouse.reading(spark, sf_dir)
    return exposure.find_narrative_indicators(tables["incidents"], tables["indicators"])


def alert_episodes(spark: SparkSession, sf_dir: str, gap_hours: int = 24) -> DataFrame:
    """Group repeated alerts for the same account and artifact into episodes, so analysts handle each episode once."""
    return timelines.sessionize_incidents(
        Warehouse.reading(spark, sf_dir)["incidents"], gap_hours
    )


def risk_band_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse the score history into risk band periods, showing when each account escalated."""
    return timelines.compute_band_periods(
        Warehouse.reading(spark, sf_dir)["account_risk_scores"]
    )
