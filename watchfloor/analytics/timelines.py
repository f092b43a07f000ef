"""Reports on the activity just before or after an event on the same account.

A range join would be quadratic in the number of events on a high-volume account. These reports instead union both
event types into one timeline and use a running aggregate, so the work stays linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from watchfloor.functions.measures import BAND_UPPER_BOUNDS, finite_or_null
from watchfloor.functions.sql import to_columns, sql_string_list
from watchfloor.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ordered import number_rows, running
from watchfloor.operators.reduce import last_per_key
from watchfloor.tools.accounts import SCORE_ORDER

# Signals at or above this value count as strong.
STRONG_SIGNAL_THRESHOLD = 0.8


def join_as_of_and_current_risk(incidents: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the account's risk score as of each incident's date, along with its current score."""
    incident_days = incidents.selectExpr(
        "incident_id", "account_id", f"{utc_date('created_at')} AS day"
    )
    history = scores.selectExpr(
        "account_id",
        "score_date AS day",
        f"struct({', '.join(SCORE_ORDER)}, risk_score, risk_band) AS score",
    )
    # Aggregating to at most one row per account and calendar day keeps the window partitions small.
    daily_scores = (
        history.unionByName(incident_days.drop("incident_id"), allowMissingColumns=True)
        .groupBy("account_id", "day")
        .agg(expr("max(score) AS score"))
    )
    window_prefix = (
        "PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    score_lookup = daily_scores.selectExpr(
        "account_id",
        "day",
        f"max(if(day IS NULL, NULL, score)) OVER ({window_prefix} AND CURRENT ROW) AS earlier",
        f"max(score) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS latest",
    )
    return lookup_join(incident_days, score_lookup, ["account_id", "day"]).selectExpr(
        "incident_id",
        "earlier.score_date AS score_date_then",
        "earlier.risk_score AS risk_score_then",
        "earlier.risk_band AS risk_band_then",
        "latest.risk_score AS risk_score_now",
        "latest.risk_band AS risk_band_now",
    )


def count_preceding_signals(
    incidents: DataFrame, signals: DataFrame, hours: int
) -> DataFrame:
    """Count the account's distinct signals in the ``hours`` up to each incident.

    The result is the running count at the incident minus the running count at the start of its lookback window.
    """
    lookback_micros = hours * MICROS_PER_HOUR
    bounds_expr = f"array(struct(unix_micros(created_at), 1), struct(unix_micros(created_at) - {lookback_micros}, -1))"
    bounds = incidents.selectExpr(
        "account_id", "incident_id", f"inline({bounds_expr}) AS (moment, sign)"
    )

    # Prefilter by time bucket, as most signals are far from any incident. A window only overlaps its bounds' buckets.
    bucket_expr = f"moment DIV {lookback_micros} AS period"
    bucketed = signals.selectExpr(
        "account_id",
        "signal_id",
        "unix_micros(observed_at) AS moment",
        f"bigint({finite_or_null('signal_value')} >= {STRONG_SIGNAL_THRESHOLD}D) AS strong",
        bucket_expr,
    )
    candidates = lookup_join(
        bucketed,
        bounds.selectExpr("account_id", bucket_expr).distinct(),
        ["account_id", "period"],
        "left_semi",
    )
    events = candidates.distinct().selectExpr(
        "account_id", "moment", "1L AS seen", "strong", "moment AS last_moment"
    )

    # Signals have a null incident ID, so they sort before a window bound with the same timestamp.
    timeline = events.unionByName(bounds, allowMissingColumns=True)
    aggregations = {"seen": "sum", "strong": "sum", "last_moment": "max"}
    return (
        running(timeline, ["account_id"], ["moment", "incident_id"], aggregations)
        .where("incident_id IS NOT NULL")
        .groupBy("incident_id")
        .agg(
            *to_columns(
                "coalesce(sum(sign * seen), 0) AS signals",
                "coalesce(sum(sign * strong), 0) AS strong_signals",
                "if(sum(sign * seen) > 0, timestamp_micros(max(last_moment)), NULL) AS last_signal_at",
            )
        )
    )


def find_follow_up_actions(
    recommendations: DataFrame, actions: DataFrame, hours: int
) -> DataFrame:
    """For each recommendation, find the first action within ``hours`` that matches its account and play."""
    recommendation_events = recommendations.selectExpr(
        "account_id",
        "recommended_play AS play",
        "unix_micros(recommended_at) AS moment",
        "recommendation_id",
    )
    action_events = actions.dropna(
        subset=["account_id", "action_type", "taken_at"]
    ).selectExpr(
        "account_id",
        "action_type AS play",
        "unix_micros(taken_at) AS moment",
        "struct(unix_micros(taken_at) AS moment, action_id) AS next",
    )
    # In descending time order, the running minimum is the next action at or after each row.
    timeline = recommendation_events.unionByName(
        action_events, allowMissingColumns=True
    )
    next_actions = running(
        timeline,
        ["account_id", "play"],
        [desc("moment"), "recommendation_id"],
        {"next": "min"},
    )
    return next_actions.where("recommendation_id IS NOT NULL").selectExpr(
        "recommendation_id",
        f"(next.moment - moment <= {hours * MICROS_PER_HOUR}) IS TRUE AS followed",
        "if(followed, next.action_id, NULL) AS action_id",
        f"if(followed, (next.moment - moment) DIV {MICROS_PER_SECOND}, NULL) AS delay_seconds",
    )


def compute_band_periods(scores: DataFrame) -> DataFrame:
    """Compute the periods each account spent in one risk band, flagging those that began with an escalation.

    Each day's last score determines its band. This leaves one row per account and day, keeping window partitions small.
    """
    valid_scores = scores.dropna(subset=["account_id", "score_date"]).select(
        "account_id", *SCORE_ORDER, "risk_band"
    )
    date_window = "OVER (PARTITION BY account_id ORDER BY score_date)"
    daily_scores = last_per_key(
        valid_scores, ["account_id", "score_date"], ["score_id"]
    ).selectExpr(
        "*",
        f"row_number() {date_window} AS day_no",
        f"lag(risk_band) {date_window} AS previous_band",
        "count(*) OVER (PARTITION BY account_id) AS all_days",
    )
    previous_rank, current_rank = (
        f"array_position(array({sql_string_list(BAND_UPPER_BOUNDS)}), {band})"
        for band in ("previous_band", "risk_band")
    )
    return daily_scores.where(
        "day_no = 1 OR risk_band IS DISTINCT FROM previous_band"
    ).selectExpr(
        "account_id",
        "score_date AS valid_from",
        f"lead(score_date) {date_window} AS valid_to",
        "risk_band",
        "previous_band",
        f"coalesce(lead(day_no) {date_window}, all_days + 1) - day_no AS scored_days",
        f"({previous_rank} > 0 AND {current_rank} > {previous_rank}) IS TRUE AS escalated",
    )


def sessionize_incidents(incidents: DataFrame, gap_hours: int) -> DataFrame:
    """Group incidents into episodes by account and indicator value, and number them within each episode.

    A gap longer than ``gap_hours`` starts a new episode, and an incident missing either key forms its own episode.
    Incidents in the same time bucket of ``gap_hours`` always share an episode, so the window functions process one
    row per bucket regardless of an account's alert volume.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    fallback_key = "if(account_id <> '' AND indicator_value <> '', NULL, incident_id)"
    alerts = incidents.selectExpr(
        "incident_id",
        "created_at",
        "status",
        f"struct(account_id, indicator_value, {fallback_key} AS apart) AS subject",
        f"floor(unix_micros(created_at) / {gap_micros}BD) AS period",
    )
    buckets = alerts.groupBy("subject", "period").agg(
        *to_columns(
            "min(struct(created_at, incident_id)) AS first",
            "max(created_at) AS last_at",
            "count(*) AS n",
            "count_if(status = 'new') AS n_open",
        )
    )
    subject_window = "OVER (PARTITION BY subject ORDER BY period)"
    episode_window = "OVER (PARTITION BY subject, opening)"
    within_gap = f"unix_micros(first.created_at) - unix_micros(lag(last_at) {subject_window}) <= {gap_micros}"
    episode_lookup = (
        buckets.selectExpr("*", f"if({within_gap}, NULL, first) AS opens")
        .selectExpr("*", f"max(opens) {subject_window} AS opening")
        .selectExpr(
            "subject",
            "period",
            "opening.incident_id AS episode_id",
            f"sum(n) {episode_window} AS episode_incidents",
            f"sum(n_open) {episode_window} AS episode_open",
            "opening.created_at AS started_at",
            f"max(last_at) {episode_window} AS ended_at",
        )
    )
    sessionized = lookup_join(alerts, episode_lookup, ["subject", "period"]).drop(
        "subject", "period", "status"
    )
    return number_rows(
        sessionized, ["created_at", "incident_id"], within=["episode_id"]
    ).selectExpr("incident_id", "episode_id", "position", *episode_lookup.columns[3:])
