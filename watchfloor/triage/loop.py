"""End-to-end jobs: evaluate a newly mined runbook from a reset state, or relearn it using uncovered incidents."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from watchfloor.plans.steps import ends_in_decision, with_steps
from watchfloor.runbook.induction import InductionConfig, induce_rules
from watchfloor.runbook.job import build_runbook, propose_rules
from watchfloor.runbook.review import approve_all
from watchfloor.session import checkpoint, run_concurrently
from watchfloor.sources.schemas import Tables
from watchfloor.sources.warehouse import Warehouse
from watchfloor.triage.job import run_triage, find_incomplete_run, triage_uncovered
from watchfloor.triage.matching import uncovered_incidents
from watchfloor.triage.scoring import (
    ACCURACY_THRESHOLD,
    evaluate_accuracy_gate,
    queue_accuracy,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoopResult:
    by_label: DataFrame
    pct: float
    passed: bool


@dataclass(frozen=True)
class FeedbackResult:
    """The learned ``rules`` with their ``recovered`` incident counts, and the uncovered totals before and after."""

    rules: DataFrame
    uncovered_before: int
    uncovered_after: int


def reset_loop(warehouse: Warehouse) -> None:
    """Clear rules and recommendations, and requeue processed incidents.

    The audit trail is retained. The queue is updated last, so a failure never leaves new incidents with stale
    recommendations. That write reuses the id of any incomplete run, which marks the run as complete.
    """
    tables_to_clear = ("runbook_rules", "triage_recommendations")
    run_concurrently(
        warehouse.spark, (partial(warehouse.clear, name) for name in tables_to_clear)
    )
    processed = warehouse["incidents"].where("status IN ('triaged', 'uncovered')")
    warehouse.update(
        "incidents",
        processed.selectExpr("incident_id", "'new' AS status"),
        find_incomplete_run(warehouse),
    )


def loop_state(tables: Tables) -> DataFrame:
    """Return ``(item, row_count)`` rows counting rules, recommendations, and incidents by status."""
    incident_counts = tables["incidents"].selectExpr(
        """stack(4, 'incidents_new', count_if(status = 'new'),
                    'incidents_triaged', count_if(status = 'triaged'),
                    'incidents_uncovered', count_if(status = 'uncovered'),
                    'incidents_other', count_if(status NOT IN ('new', 'triaged', 'uncovered'))) AS (item, row_count)"""
    )
    rule_counts, recommendation_counts = (
        tables[name].selectExpr(f"'{name}'", "count(*)")
        for name in ("runbook_rules", "triage_recommendations")
    )
    return incident_counts.union(rule_counts).union(recommendation_counts)


def run_closed_loop(
    warehouse: Warehouse, threshold: float = ACCURACY_THRESHOLD
) -> LoopResult:
    """Measure the triage accuracy of a newly mined runbook over the whole queue.

    This approves rules without review and discards existing recommendations, so run it on a working copy.
    """
    _require_approver(warehouse)
    reset_loop(warehouse)
    build_runbook(warehouse)
    invalid_rule = (
        with_steps(warehouse["runbook_rules"])
        .where(f"NOT {ends_in_decision('steps')}")
        .first()
    )
    if invalid_rule:
        raise ValueError(
            f"the plan of {invalid_rule.rule_id} does not end in a decision"
        )
    approve_all(warehouse)
    by_label = checkpoint(
        queue_accuracy(run_triage(warehouse).decisions, warehouse["incidents"])
    )
    overall = evaluate_accuracy_gate(by_label, threshold).first()
    log.info(
        "%s%% of the plays are right, which %s",
        overall.pct,
        "passes" if overall.passed else "fails",
    )
    return LoopResult(by_label, overall.pct, overall.passed)


def learn_runbook(
    warehouse: Warehouse, config: InductionConfig = InductionConfig()
) -> DataFrame:
    """Replace the runbook with rules induced from investigations and uncovered incidents, and return them sorted by id.

    The new rules are pending review. If none has a valid plan, the existing runbook is kept.
    """
    uncovered = uncovered_incidents(warehouse["incidents"])
    propose_rules(
        warehouse, induce_rules(warehouse["investigations"], uncovered, config)
    )
    return warehouse["runbook_rules"].orderBy("rule_id")


def run_feedback_loop(
    warehouse: Warehouse, config: InductionConfig = InductionConfig()
) -> FeedbackResult:
    """Triage the backlog, learn and auto-approve a runbook using the uncovered incidents, then reprocess them."""
    _require_approver(warehouse)
    run_triage(warehouse)
    learn_runbook(warehouse, config)
    approve_all(warehouse)
    retried = triage_uncovered(warehouse).decisions
    before, after = retried.selectExpr(
        "count(*)", "count_if(status = 'uncovered')"
    ).first()
    log.info(
        "%d incidents were uncovered, and with the learned runbook %d still are",
        before,
        after,
    )
    recovered_counts = retried.groupBy(col("matched_rule_id").alias("rule_id")).agg(
        expr("count(*) AS recovered")
    )
    return FeedbackResult(
        warehouse["runbook_rules"]
        .join(recovered_counts, "rule_id", "left")
        .fillna(0, ["recovered"]),
        before,
        after,
    )


def _require_approver(warehouse: Warehouse) -> None:
    if not warehouse.caller.privileged:
        raise PermissionError(
            f"{warehouse.caller.name} is not privileged and could not approve the new rules"
        )
