"""Manual rule review. Triage only applies rules that a privileged user has approved."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, desc, desc_nulls_last, expr, lit

from watchfloor.functions.sql import to_columns, sql_string_list
from watchfloor.operators.ordered import number_rows
from watchfloor.sources.warehouse import Warehouse

REVIEW_STATUSES = ("approved", "rejected")


class NoApprovedRules(RuntimeError):
    """Raised when triage starts without any approved rules."""


def approved_rules(rules: DataFrame) -> DataFrame:
    return rules.where("status = 'approved'")


def require_approved_rules(rules: DataFrame) -> None:
    """Raise if no rule is approved, since a run would then mark the whole queue as uncovered."""
    if approved_rules(rules).isEmpty():
        raise NoApprovedRules(
            "no rule is approved; build a runbook and review it first"
        )


def pending_rules(rules: DataFrame) -> DataFrame:
    """Return the rules pending review with their ``position``, ranked by highest confidence, then most recent."""
    sort_keys = [desc_nulls_last("confidence"), desc("created_at"), "rule_id"]
    pending = rules.where("status = 'proposed'").drop(
        "status", "reviewed_by", "reviewed_at"
    )
    return number_rows(pending, sort_keys).withColumn("position", expr("int(position)"))


def approve_all(warehouse: Warehouse, reviewed_at: datetime | None = None) -> DataFrame:
    """Approve every proposed rule as the caller and return those decisions. Earlier decisions are unchanged."""
    _require_privilege(warehouse)
    proposed = warehouse["runbook_rules"].where("status = 'proposed'")
    return _record_reviews(
        warehouse, proposed.selectExpr("rule_id", "'approved' AS status"), reviewed_at
    )


def apply_decisions(
    warehouse: Warehouse, decisions: DataFrame, reviewed_at: datetime | None = None
) -> None:
    """Atomically record ``(rule_id, status)`` decisions with the caller as the reviewer.

    A decision may overwrite an earlier one. Unknown ids are ignored.
    """
    _require_privilege(warehouse)
    decisions_by_rule = decisions.groupBy("rule_id").agg(
        *to_columns(
            "min(status) AS status",
            f"every((status IN ({sql_string_list(REVIEW_STATUSES)})) IS TRUE) AND min(status) = max(status) AS acceptable",
        )
    )
    invalid_decision = decisions_by_rule.where("NOT acceptable").first()
    if invalid_decision:
        raise ValueError(
            f"the decision on {invalid_decision.rule_id} must be exactly one of {' or '.join(REVIEW_STATUSES)}"
        )
    _record_reviews(
        warehouse,
        decisions_by_rule.join(warehouse["runbook_rules"], "rule_id", "left_semi"),
        reviewed_at,
    )


def _require_privilege(warehouse: Warehouse) -> None:
    if not warehouse.caller.privileged:
        raise PermissionError(
            f"{warehouse.caller.name} is not privileged and may not decide on rules"
        )


def _record_reviews(
    warehouse: Warehouse, decisions: DataFrame, reviewed_at: datetime | None
) -> DataFrame:
    audit_columns = {
        "reviewed_by": lit(warehouse.caller.name),
        "reviewed_at": current_timestamp() if reviewed_at is None else lit(reviewed_at),
    }
    return warehouse.update("runbook_rules", decisions.withColumns(audit_columns))
