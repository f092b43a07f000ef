"""Tools keyed by account ID, and the latest-score lookup used by most reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, xxhash64

from watchfloor.operators.joins import (
    Keys,
    aggregate_for_keys,
    is_broadcastable,
    filter_by_keys,
)
from watchfloor.operators.ordered import number_rows
from watchfloor.operators.reduce import last_per_key
from watchfloor.sources.schemas import Tables

# An account's current score is the one that sorts last by these columns.
SCORE_ORDER = ("score_date", "score_id")


def latest_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return ``account_id`` and ``columns`` from the single latest score row for each account.

    Supports both batch and streaming DataFrames.
    """
    required_columns = dict.fromkeys(("account_id", *columns, *SCORE_ORDER))
    history = scores.where("account_id IS NOT NULL").selectExpr(*required_columns)
    key_columns = ["account_id"]
    if not scores.isStreaming:  # Streaming state is keyed by account_id only
        # The history is sorted by key, and a numeric hash sorts faster than IDs with a common prefix.
        history = history.withColumn("_hash", xxhash64("account_id"))
        key_columns = ["_hash", *key_columns]
    return last_per_key(history, key_columns, SCORE_ORDER).selectExpr(
        "account_id", *columns
    )


def current_risk(tables: Tables, account_ids: Keys | None = None) -> DataFrame:
    """Return the current risk score, band and top signal for each scored account."""
    columns = ("risk_score", "risk_band", "top_signal")
    scores = tables["account_risk_scores"]
    return aggregate_for_keys(
        scores,
        "account_id",
        account_ids,
        lambda history: latest_scores(history, *columns),
    )


def get_account_risk(tables: Tables, account_ids: Keys | None = None) -> DataFrame:
    """Return customer details and current risk for each account, omitting unknown and unscored accounts."""
    customers = tables["accounts"].selectExpr("account_id", "customer_name", "segment")
    if is_broadcastable(account_ids):
        customers = filter_by_keys(customers, "account_id", account_ids)
    return customers.join(current_risk(tables, account_ids), "account_id")


def get_account_actions(tables: Tables, account_ids: Keys | None = None) -> DataFrame:
    """Return all protective actions taken on the accounts."""
    return filter_by_keys(
        tables["account_actions"].where("account_id IS NOT NULL"),
        "account_id",
        account_ids,
    )


def ranked_account_actions(
    tables: Tables, account_ids: Keys | None = None
) -> DataFrame:
    """Return :func:`get_account_actions` rows with a ``position`` row number per account, newest first."""
    sort_order = [desc_nulls_last("taken_at"), "action_id"]
    return number_rows(
        get_account_actions(tables, account_ids), sort_order, within=["account_id"]
    ).selectExpr(
        "account_id",
        "position",
        "action_type",
        "reason_summary",
        "taken_by",
        "taken_at",
        "related_investigation_id",
    )
