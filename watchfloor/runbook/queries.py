"""Runbook mining and review queries over a directory of tables. Writes go to a private working copy."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.governance.policy import Caller
from watchfloor.plans.binding import with_plan_summary
from watchfloor.runbook import patterns
from watchfloor.runbook.backtest import backtest, token_coverage
from watchfloor.runbook.features import extract_features
from watchfloor.runbook.job import build_runbook, propose_rules
from watchfloor.runbook.review import approve_all, pending_rules
from watchfloor.runbook.shortlist import consolidate, shortlist
from watchfloor.sources.warehouse import Warehouse

# Default approver and approval timestamp for the runbook.
APPROVER = Caller("lead@soc.example", privileged=True)
APPROVAL_TIME = datetime(2026, 6, 11, 12, tzinfo=UTC)


def investigation_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract, store and return the symptoms, steps, plays and outcome in each investigation's text."""
    warehouse = Warehouse.trial(spark, sf_dir)
    return warehouse.replace(
        "investigation_features", extract_features(warehouse["investigations"])
    ).drop("raw_reply")


def pattern_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct symptom-to-containment patterns of past investigations, with their support and outcomes."""
    return patterns.response_patterns(
        extract_features(Warehouse.reading(spark, sf_dir)["investigations"])
    )


def uncovered_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group uncovered incidents by symptom signature to show what the next runbook should address."""
    return patterns.incident_patterns(
        Warehouse.reading(spark, sf_dir)["incidents"].where("status = 'uncovered'")
    )


def unlisted_symptoms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the out-of-vocabulary findings in uncovered incidents, which no mined rule can cover."""
    return patterns.unlisted_symptoms(
        Warehouse.reading(spark, sf_dir)["incidents"].where("status = 'uncovered'")
    )


def runbook_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine a runbook of proposed rules from the investigations and return the stored rules."""
    return with_plan_summary(build_runbook(Warehouse.trial(spark, sf_dir))).selectExpr(
        "scenario_hint",
        "rule_id",
        "symptom_pattern",
        "actions",
        "play",
        "action_plan",
        "evidence_count",
        "confidence",
        "status",
    )


def rule_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and validate the stored rules as drafts, propose the valid ones and report errors for the rest."""
    warehouse = Warehouse.trial(spark, sf_dir)
    validation_results = propose_rules(warehouse, warehouse["runbook_rules"])
    return validation_results.selectExpr(
        "rule_id", "kept", "problems", "step_count", "ends_in_decision"
    )


def review_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rules pending review, ranked by descending confidence."""
    return pending_rules(Warehouse.reading(spark, sf_dir)["runbook_rules"])


def review_shortlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shortlist the proposed rules that together best cover the approved runbook's gaps with the fewest wrong plays."""
    warehouse = Warehouse.reading(spark, sf_dir)
    return shortlist(warehouse["runbook_rules"], warehouse["incidents"])


def runbook_consolidation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend which approved and proposed rules to keep, approve or withdraw for a compact runbook."""
    warehouse = Warehouse.reading(spark, sf_dir)
    return consolidate(warehouse["runbook_rules"], warehouse["incidents"])


def rule_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often each proposed rule would have fired on historical incidents, and how often correctly."""
    warehouse = Warehouse.reading(spark, sf_dir)
    return backtest(
        warehouse["runbook_rules"].where("status = 'proposed'"), warehouse["incidents"]
    )


def rule_token_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report incident coverage per rule and token, to find tokens that never match and those worth approving."""
    warehouse = Warehouse.reading(spark, sf_dir)
    return token_coverage(warehouse["runbook_rules"], warehouse["incidents"])


def runbook_approve_all(
    spark: SparkSession,
    sf_dir: str,
    approver: Caller = APPROVER,
    reviewed_at: datetime = APPROVAL_TIME,
) -> DataFrame:
    """Approve every proposed rule, recording the reviewer and timestamp, and return all rules after the update."""
    warehouse = Warehouse.trial(spark, sf_dir, approver)
    approve_all(warehouse, reviewed_at)
    return warehouse["runbook_rules"].selectExpr(
        "rule_id", "scenario_hint", "status", "reviewed_by", "reviewed_at"
    )
