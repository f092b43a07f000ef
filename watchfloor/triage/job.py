"""The triage job. Each run performs the same five writes regardless of batch size.

It writes decisions, tool outputs, outcomes, recommendations and finally incident statuses, all tagged with the run id.
A run with no status write is incomplete. Batch and streaming jobs both resume it under the same id before processing
anything else, so the stored status is enough to process each incident exactly once.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp, expr, lit

from watchfloor.cases.evidence import rows_in
from watchfloor.operators.joins import lookup_join, build_key_prefilter
from watchfloor.plans.binding import bind_argument_expr, with_plan_summary
from watchfloor.runbook.review import approved_rules, require_approved_rules
from watchfloor.sources.warehouse import Warehouse, new_batch_name
from watchfloor.triage.evidence import (
    ToolExecutor,
    call_id,
    gather_evidence,
    with_row_counts,
)
from watchfloor.triage.matching import (
    match_incidents,
    new_incidents,
    uncovered_incidents,
)
from watchfloor.vocabulary import NO_RULE, TOOL_PARAMETERS

log = logging.getLogger(__name__)

# Number of incidents processed per scheduled run, and number shown in a run summary.
SCHEDULED_BATCH_SIZE = 40
SUMMARY_SAMPLE_SIZE = 5

# Distinguishes full runs from batches that only record decisions.
_RUN_PREFIX = "run-"

_QUEUE_ORDER = ("created_at", "incident_id")

OUTCOME_COLUMNS = (
    "incident_id",
    "account_id",
    "indicator_value",
    "matched_rule_id",
    "status",
    "recommended_play",
    "rationale",
)

# Takes incidents and rules, and adds the same columns as ``match_incidents``.
Router = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Summary:
    triaged: int
    uncovered: int
    samples: list[Row]

    def __str__(self) -> str:
        examples = (
            "{} matched {} ({}): {}, with evidence from {}".format(*sample)
            for sample in self.samples
        )
        return "\n  ".join(
            [f"{self.triaged} triaged, {self.uncovered} uncovered", *examples]
        )


@dataclass(frozen=True)
class TriageResult:
    """The rows written to ``triage_outcomes`` by one or more runs."""

    decisions: DataFrame

    def evidence(self) -> DataFrame:
        """Return one row per incident and tool, with the call's argument, id and row count."""
        return self.decisions.selectExpr("incident_id", "inline(evidence_calls)")

    def outcomes(self, *extra_columns: str) -> DataFrame:
        """Return each incident's outcome and evidence row count."""
        evidence_rows = f"{rows_in('evidence_calls')} AS evidence_rows"
        return self.decisions.selectExpr(
            *OUTCOME_COLUMNS, *extra_columns, evidence_rows
        )

    def summary(self) -> Summary:
        counts = self.decisions.selectExpr(
            "count_if(status = 'triaged')", "count_if(status = 'uncovered')"
        ).first()
        samples = self.decisions.where("status = 'triaged'").selectExpr(
            "incident_id",
            "matched_rule_id",
            "scenario_hint",
            "recommended_play",
            "evidence_calls.tool AS tools",
        )
        return Summary(*counts, samples.take(SUMMARY_SAMPLE_SIZE))


def run_triage(
    warehouse: Warehouse, limit: int | None = None, router: Router = match_incidents
) -> TriageResult:
    """Triage the ``limit`` oldest new incidents (all by default). Tools run with the caller's column masks applied."""
    require_approved_rules(warehouse["runbook_rules"])
    resume_incomplete_run(warehouse)
    result = triage_incidents(
        warehouse, next_batch(warehouse, limit), warehouse["runbook_rules"], router
    )
    log.info("triage finished: %s", result.summary())
    return result


def next_batch(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Return the ``limit`` oldest new incidents (all by default), scanning only the queue's open partition."""
    queue = new_incidents(warehouse.open_rows("incidents"))
    if limit is None:
        return queue
    # Select the batch using two narrow columns, so narratives are read only for the selected incidents.
    batch_keys = queue.select(*_QUEUE_ORDER).orderBy(*_QUEUE_ORDER).limit(limit)
    return (
        build_key_prefilter(batch_keys, ["incident_id"])(queue)
        .orderBy(*_QUEUE_ORDER)
        .limit(limit)
    )


def triage_uncovered(
    warehouse: Warehouse, router: Router = match_incidents
) -> TriageResult:
    """Reprocess only the uncovered incidents using the current rules."""
    require_approved_rules(warehouse["runbook_rules"])
    resume_incomplete_run(warehouse)
    uncovered = uncovered_incidents(warehouse["incidents"])
    return triage_incidents(warehouse, uncovered, warehouse["runbook_rules"], router)


def recover_stopped_run(warehouse: Warehouse) -> DataFrame:
    """Mark new incidents that already have a recommendation as triaged, and return their ids.

    Call this before :func:`run_triage` if another system may have failed between writing recommendations and statuses.
    """
    require_approved_rules(warehouse["runbook_rules"])
    resume_incomplete_run(warehouse)
    recommended_ids = (
        warehouse["triage_recommendations"].select("incident_id").distinct()
    )
    recoverable = next_batch(warehouse).join(
        recommended_ids, "incident_id", "left_semi"
    )
    return warehouse.update(
        "incidents", recoverable.selectExpr("incident_id", "'triaged' AS status")
    ).drop("status")


def find_incomplete_run(warehouse: Warehouse) -> str | None:
    """Return the latest run's id if it wrote its decisions but not its statuses, otherwise None."""
    run_ids = [
        version.batch
        for version in warehouse.versions("match_audit")
        if str(version.batch).startswith(_RUN_PREFIX)
    ]
    return (
        run_ids[-1]
        if run_ids and not warehouse.has_batch("incidents", run_ids[-1])
        else None
    )


def resume_incomplete_run(
    warehouse: Warehouse, toolbox: ToolExecutor | None = None
) -> None:
    """Complete an interrupted run's remaining writes from its stored decisions."""
    if run_id := find_incomplete_run(warehouse):
        log.warning("completing the stopped run %s", run_id)
        _execute_decisions(
            warehouse,
            warehouse["match_audit"].where(col("run_id") == run_id),
            run_id,
            toolbox,
        )


def triage_incidents(
    warehouse: Warehouse,
    incidents: DataFrame,
    rules: DataFrame,
    router: Router,
    toolbox: ToolExecutor | None = None,
) -> TriageResult:
    """Triage ``incidents`` against ``rules`` in a new run, using ``toolbox`` if given or else the warehouse for evidence."""
    run_id = _RUN_PREFIX + new_batch_name()
    decisions = record_decisions(warehouse, incidents, rules, run_id, router)
    return _execute_decisions(warehouse, decisions, run_id, toolbox)


def record_decisions(
    warehouse: Warehouse,
    incidents: DataFrame,
    rules: DataFrame,
    run_id: str,
    router: Router = match_incidents,
) -> DataFrame:
    """Route the incidents and append each decision, with its source narrative, to ``match_audit``."""
    matches = router(incidents, rules).withColumns(
        {"run_id": lit(run_id), "decided_at": current_timestamp()}
    )
    return warehouse.append(
        "match_audit", _build_decisions(matches, approved_rules(rules), run_id), run_id
    )


def record_evidence(
    warehouse: Warehouse,
    decisions: DataFrame,
    run_id: str,
    toolbox: ToolExecutor | None = None,
) -> TriageResult:
    """Execute the tool calls of stored ``decisions`` and write each outcome with references to the output rows."""
    calls = decisions.selectExpr(
        "incident_id", "posexplode(calls) AS (place, call)"
    ).select("*", "call.*")
    calls_with_counts = with_row_counts(
        calls, gather_evidence(warehouse, calls, run_id, toolbox=toolbox)
    )
    # A plan calls each tool at most once, so counts pivot into a fixed set of aggregates that Spark computes without a sort.
    count_exprs = ", ".join(
        f"max(if(place = {position}, row_count, NULL))"
        for position in range(len(TOOL_PARAMETERS))
    )
    row_counts = expr(f"array({count_exprs}) AS row_counts")
    evidence_calls_expr = "transform(calls, (call, n) -> struct(call.tool, call.argument, call.call_id, row_counts[n] AS row_count))"
    outcomes = decisions.join(
        calls_with_counts.groupBy("incident_id").agg(row_counts), "incident_id", "left"
    )
    outcomes = outcomes.withColumn(
        "evidence_calls", expr(f"coalesce({evidence_calls_expr}, array())")
    )
    return TriageResult(warehouse.append("triage_outcomes", outcomes, run_id))


def _execute_decisions(
    warehouse: Warehouse,
    decisions: DataFrame,
    run_id: str,
    toolbox: ToolExecutor | None,
) -> TriageResult:
    """Write the evidence, outcomes, recommendations and statuses for stored decisions.

    Safe to retry: each write reads a previous write's persisted result and is idempotent per run.
    """
    result = record_evidence(warehouse, decisions, run_id, toolbox)
    recommendations = result.decisions.where("recommended_play IS NOT NULL")
    warehouse.append(
        "triage_recommendations",
        as_recommendations(recommendations, warehouse.caller.name),
        run_id,
    )
    warehouse.update("incidents", result.decisions, run_id)
    return result


def _build_decisions(matches: DataFrame, rules: DataFrame, run_id: str) -> DataFrame:
    """Add each matched incident's new ``status``, its rule's play and rationale, and its bound tool ``calls``.

    A matched incident is marked 'triaged' even if the rule's plan recommends nothing.
    """
    plans = with_plan_summary(rules).selectExpr(
        "rule_id AS matched_rule_id", "play", "decision_rationale", "calls"
    )
    argument = bind_argument_expr("call.argument")
    bound_call = f"struct(call.tool, {argument} AS argument, {call_id(run_id, 'call.tool', argument)} AS call_id)"
    return lookup_join(matches, plans, ["matched_rule_id"]).selectExpr(
        *matches.columns,
        f"if(matched_rule_id = '{NO_RULE}', 'uncovered', 'triaged') AS status",
        "if(play <> '', play, NULL) AS recommended_play",
        "if(play <> '', coalesce(decision_rationale, ''), NULL) AS rationale",
        f"transform(calls, call -> {bound_call}) AS calls",
    )


def as_recommendations(decisions: DataFrame, author: str) -> DataFrame:
    """Add id, timestamp and author. The id is a hash of the run and incident ids, so it is stable across task retries."""
    return decisions.withColumns(
        {
            "recommendation_id": expr(
                "concat('REC-', left(sha2(concat(run_id, '/', incident_id), 256), 32))"
            ),
            "evidence": lit(None),
            "recommended_at": current_timestamp(),
            "recommended_by": lit(author),
        }
    )
