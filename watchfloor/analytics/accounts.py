"""Reports on account risk scores, risk signals and protective actions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lit,
)

from watchfloor.analytics.relations import join_child_aggregates, with_parent_columns
from watchfloor.functions.measures import finite_or_null, is_severe
from watchfloor.functions.sql import to_columns
from watchfloor.governance.views import ACCOUNT_LABEL, build_safe_view
from watchfloor.operators.joins import filter_by_keys
from watchfloor.operators.ordered import number_rows
from watchfloor.sources.schemas import Tables
from watchfloor.tools.accounts import latest_scores

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def get_action_history(tables: Tables, account_label: str) -> DataFrame:
    """Return the actions and their reasons for ``account_label``, newest first, using only the safe view."""
    # Catalyst cannot push the label predicate down to the scores, so filter both inputs of the view here.
    label_filter = expr(ACCOUNT_LABEL) == lit(account_label)
    filtered_tables = {
        name: tables[name].where(label_filter)
        for name in ("account_actions", "account_risk_scores")
    }
    actions = build_safe_view(filtered_tables, "account_action_explanations")
    return number_rows(actions, [desc_nulls_last("taken_at"), "action_id"]).selectExpr(
        "position",
        "account_label",
        "action_type",
        "reason_summary",
        "risk_band",
        "taken_at",
    )


def rank_action_types(actions: DataFrame) -> DataFrame:
    """Rank protective action types by descending frequency."""
    counts = actions.groupBy("action_type").agg(expr("count(*) AS actions"))
    ranked = number_rows(counts, [desc("actions"), asc_nulls_last("action_type")])
    return ranked.withColumn("position", expr("int(position)"))


def get_signal_history(signals: DataFrame, account_id: str) -> DataFrame:
    """Return an account's signals, newest first. The sort is distributed because one account can dominate the table."""
    account_signals = filter_by_keys(signals, "account_id", account_id).drop(
        "account_id"
    )
    return number_rows(
        account_signals, [desc_nulls_last("observed_at"), "signal_id"]
    ).drop("signal_id")


def estimate_signal_quantiles(signals: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 values per signal type, after deduplicating redelivered signals."""
    quantiles_expr = f"percentile_approx(signal_value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
    return (
        signals.where(f"{finite_or_null('signal_value')} IS NOT NULL")
        .selectExpr("signal_id", "signal_type", "signal_value")
        .distinct()
        .groupBy("signal_type")
        .agg(*to_columns("count(*) AS signals", quantiles_expr))
        .selectExpr(
            "signal_type",
            "signals",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def compute_monthly_trend(tables: Tables) -> DataFrame:
    """Compute score, account and high-score counts and the mean score per month and customer segment."""
    scores = (
        tables["account_risk_scores"]
        .where("score_date IS NOT NULL")
        .selectExpr(
            "score_id",
            "account_id",
            "trunc(score_date, 'month') AS score_month",
            "risk_score",
            "risk_band",
        )
        .distinct()
    )
    account_aggs = to_columns(
        "count(*) AS scores",
        f"count_if({is_severe('risk_band')}) AS high_scores",
        "sum(risk_score) AS total",
        "count(risk_score) AS rated",
    )
    segment_aggs = to_columns(
        "sum(scores) AS scores",
        "count(account_id) AS accounts",
        "sum(high_scores) AS high_scores",
        "try_divide(sum(total), sum(rated)) AS avg_score",
    )
    per_account = scores.groupBy("score_month", "account_id").agg(*account_aggs)
    with_segment = with_parent_columns(
        per_account, "account_risk_scores", tables, "segment"
    )
    return with_segment.groupBy("score_month", "segment").agg(*segment_aggs)


def find_unactioned_accounts(tables: Tables, since: datetime) -> DataFrame:
    """Return currently high-risk accounts with no protective action at or after ``since``."""
    high_risk_scores = latest_scores(
        tables["account_risk_scores"], "risk_band", "top_signal"
    ).where(is_severe("risk_band"))
    last_actions = (
        tables["account_actions"]
        .groupBy("account_id")
        .agg(expr("max(taken_at) AS last_action_at"))
    )
    open_counts = (
        tables["incidents"]
        .where("status = 'new'")
        .groupBy("account_id")
        .agg(expr("count(*) AS open_incidents"))
    )
    return (
        high_risk_scores.join(tables["accounts"], "account_id", "left_semi")
        .join(last_actions, "account_id", "left")
        .where(isnull("last_action_at") | (col("last_action_at") < lit(since)))
        .join(open_counts, "account_id", "left")
        .fillna(0, ["open_incidents"])
    )


def build_activity_profiles(tables: Tables) -> DataFrame:
    """Summarise signals, scores, actions and investigations per account, deduplicating redelivered rows.

    Each table is aggregated before the join so that fan-out cannot inflate the measures.
    """

    def aggregate_distinct(
        table_name: str, columns: list[str], group_keys: list[str], *agg_exprs: str
    ) -> DataFrame:
        return (
            tables[table_name]
            .select(*group_keys, *columns)
            .distinct()
            .groupBy(*group_keys)
            .agg(*to_columns(*agg_exprs))
        )

    signals_by_type = aggregate_distinct(
        "risk_signals",
        ["signal_id", "observed_at"],
        ["account_id", "signal_type"],
        "count(*) AS n",
        "max(observed_at) AS last_at",
    )
    child_aggregates = {
        "risk_signals": signals_by_type.groupBy("account_id").agg(
            *to_columns(
                "sum(n) AS signals",
                "min(struct(-n, signal_type)) FILTER (WHERE signal_type IS NOT NULL).signal_type AS main_signal",
                "max(last_at) AS last_signal_at",
            )
        ),
        "account_risk_scores": aggregate_distinct(
            "account_risk_scores",
            ["score_id", "risk_score"],
            ["account_id"],
            "count(*) AS scores",
            "min(risk_score) AS min_score",
            "max(risk_score) AS max_score",
        ),
        "account_actions": aggregate_distinct(
            "account_actions",
            ["action_id", "taken_at"],
            ["account_id"],
            "count(*) AS actions",
            "max(taken_at) AS last_action_at",
        ),
        "investigations": tables["investigations"]
        .groupBy("related_account_id")
        .agg(
            *to_columns(
                "count(*) AS investigations", "max(opened_at) AS last_investigation_at"
            )
        ),
    }
    profiles = join_child_aggregates(
        tables["accounts"].select("account_id", "segment"), "accounts", child_aggregates
    )
    return profiles.fillna(0, ["signals", "scores", "actions", "investigations"])
