"""Run the triage jobs and their checks against a directory of tables. Writes go to a private working copy."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json

from watchfloor.cases.evidence import explode_output_cells, get_referenced_outputs
from watchfloor.governance.policy import GUEST
from watchfloor.governance.redaction import publish_redacted
from watchfloor.operators.ordered import top_n
from watchfloor.plans.binding import resolve_plan_arguments, with_plan_summary
from watchfloor.runbook.review import approved_rules
from watchfloor.sources.files import TIMESTAMP_FORMAT
from watchfloor.sources.warehouse import Warehouse, new_batch_name
from watchfloor.triage import job, scoring
from watchfloor.triage.evidence import gather_evidence
from watchfloor.triage.gaps import extend_runbook, evaluate_on_holdout
from watchfloor.triage.loop import (
    loop_state,
    reset_loop,
    run_closed_loop,
    run_feedback_loop,
)
from watchfloor.triage.matching import (
    match_incidents,
    new_incidents,
    routing_changes,
    uncovered_incidents,
)

# The main output fields of the five tools, exported as columns.
EXPORTED_FIELDS = (
    "query_status string, campaign_id string, sibling_count bigint, account_id string, risk_band string, hits bigint, "
    "action_type string, taken_at timestamp, customer_name string, risk_score int"
)


def rule_match_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each new incident to its best approved rule, and record the score and matched tokens."""
    decisions = _record_decisions(Warehouse.trial(spark, sf_dir), new_batch_name())
    return decisions.selectExpr(
        "incident_id", "matched_rule_id", "scenario_hint", "score", "matched_tokens"
    )


def plan_argument_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each matched plan's arguments, bound to the incident's values."""
    tables = Warehouse.reading(spark, sf_dir)
    rules = approved_rules(tables["runbook_rules"])
    return resolve_plan_arguments(
        match_incidents(new_incidents(tables["incidents"]), rules), rules
    )


def triage_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tool steps of every matched plan, store the outputs, and return each call's row count."""
    warehouse = Warehouse.trial(spark, sf_dir)
    run_id = new_batch_name()
    result = job.record_evidence(
        warehouse, _record_decisions(warehouse, run_id), run_id
    )
    return result.evidence().drop("call_id")


def evidence_cells_by_call(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the whole queue's evidence as searchable cells, deduplicated across incidents that share a call."""
    warehouse = Warehouse.trial(spark, sf_dir)
    run_id = new_batch_name()
    gather_evidence(
        warehouse,
        _record_decisions(warehouse, run_id).selectExpr("inline(calls)"),
        run_id,
    )
    return explode_output_cells(warehouse["tool_outputs"]).select(
        "tool", "argument", "row_no", "field", "item_no", "value"
    )


def triage_evidence_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Triage the queue, publish the redacted evidence, and return it as seen by an unprivileged reader."""
    warehouse = Warehouse.trial(spark, sf_dir)
    warehouse.clear("triage_recommendations")
    job.run_triage(warehouse)
    publish_redacted(warehouse)
    reader = warehouse.as_caller(GUEST)
    outputs = get_referenced_outputs(
        reader["redacted_recommendations"], reader["redacted_tool_outputs"]
    )
    fields = from_json(
        "output",
        EXPORTED_FIELDS,
        {"timeZone": "UTC", "timestampFormat": TIMESTAMP_FORMAT},
    )
    return outputs.withColumn("fields", fields).select(
        "tool", "argument", "row_no", "recommendations", "fields.*"
    )


def triage_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Triage every new incident: match it, gather its evidence, write a recommendation and update the queue."""
    return job.run_triage(Warehouse.trial(spark, sf_dir)).outcomes()


def triage_batch(
    spark: SparkSession, sf_dir: str, limit: int = job.SCHEDULED_BATCH_SIZE
) -> DataFrame:
    """Triage one scheduled batch of the oldest new incidents."""
    outcomes = job.run_triage(Warehouse.trial(spark, sf_dir), limit).outcomes(
        "created_at"
    )
    return top_n(outcomes, ["created_at", "incident_id"], limit).drop("created_at")


def triage_schedule(spark: SparkSession, sf_dir: str, num_runs: int = 3) -> DataFrame:
    """Compact the queue, run consecutive scheduled batches, and return each incident's outcome with its run number."""
    warehouse = Warehouse.trial(spark, sf_dir)
    warehouse.compact("incidents")
    outcomes = (
        job.run_triage(warehouse, job.SCHEDULED_BATCH_SIZE).outcomes(
            f"{run + 1} AS run"
        )
        for run in range(num_runs)
    )
    return reduce(DataFrame.union, outcomes)


def triage_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume interrupted triage without duplicating recommendations, and return every incident's outcome."""
    warehouse = Warehouse.trial(spark, sf_dir)
    recovered = job.recover_stopped_run(warehouse).selectExpr(
        "incident_id", "'recovered' AS outcome"
    )
    processed = job.run_triage(warehouse).decisions.selectExpr(
        "incident_id", "'processed' AS outcome"
    )
    recommendation_counts = (
        warehouse["triage_recommendations"]
        .groupBy("incident_id")
        .agg(expr("count(*) AS recommendations"))
    )
    return (
        warehouse["incidents"]
        .join(recovered.union(processed), "incident_id", "left")
        .join(recommendation_counts, "incident_id", "left")
        .selectExpr(
            "incident_id",
            "coalesce(outcome, 'untouched') AS outcome",
            "status",
            "coalesce(recommendations, 0) AS recommendations",
        )
    )


def triage_reset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset the loop, and count rules, recommendations and incidents before and after."""
    warehouse = Warehouse.trial(spark, sf_dir)
    before = loop_state(warehouse).withColumnRenamed("row_count", "rows_before")
    reset_loop(warehouse)
    return before.join(
        loop_state(warehouse).withColumnRenamed("row_count", "rows_after"), "item"
    )


def closed_loop_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset, mine a runbook, approve it, triage the whole queue and return accuracy per ground-truth label."""
    return run_closed_loop(Warehouse.trial(spark, sf_dir)).by_label


def runbook_feedback_loop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a new runbook from past cases and uncovered incidents, and return each rule with its recovered count."""
    return with_plan_summary(
        run_feedback_loop(Warehouse.trial(spark, sf_dir)).rules
    ).select(
        "rule_id",
        "symptom_pattern",
        "evidence_count",
        "play",
        "confidence",
        "actions",
        "recovered",
    )


def runbook_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose rules for incidents that no approved rule matches, with the number each would recover and divert."""
    return with_plan_summary(extend_runbook(Warehouse.trial(spark, sf_dir))).select(
        "rule_id",
        "symptom_pattern",
        "evidence_count",
        "play",
        "confidence",
        "actions",
        "recovered",
        "diverted",
    )


def runbook_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a runbook from 80% of the investigations and validate each rule's confidence on the remaining 20%."""
    tables = Warehouse.reading(spark, sf_dir)
    return evaluate_on_holdout(
        tables["investigations"], uncovered_incidents(tables["incidents"])
    )


def accuracy_by_scenario(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score stored recommendations against the ground-truth labels, per scenario."""
    tables = Warehouse.reading(spark, sf_dir)
    return scoring.accuracy_by(
        tables["triage_recommendations"], tables["incidents"], "scenario_label"
    )


def accuracy_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score stored rule-driven recommendations per rule, to identify rules that should be withdrawn."""
    tables = Warehouse.reading(spark, sf_dir)
    recommendations = scoring.filter_rule_driven(tables["triage_recommendations"])
    return scoring.accuracy_by(recommendations, tables["incidents"], "matched_rule_id")


def play_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix: recommendation counts per scenario and play."""
    tables = Warehouse.reading(spark, sf_dir)
    return scoring.play_confusion(tables["triage_recommendations"], tables["incidents"])


def runbook_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview how approving all proposed rules would change the routing of new incidents."""
    tables = Warehouse.reading(spark, sf_dir)
    rules = tables["runbook_rules"]
    all_approved = rules.replace("proposed", "approved", ["status"])
    return routing_changes(new_incidents(tables["incidents"]), rules, all_approved)


def accuracy_gate(
    spark: SparkSession, sf_dir: str, threshold: float = scoring.ACCURACY_THRESHOLD
) -> DataFrame:
    """Check whether the overall accuracy of rule-driven triage meets the release threshold."""
    tables = Warehouse.reading(spark, sf_dir)
    overall = scoring.accuracy_by(
        scoring.filter_rule_driven(tables["triage_recommendations"]),
        tables["incidents"],
    )
    return scoring.evaluate_accuracy_gate(overall, threshold)


def recommendation_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit every recommendation for a disallowed play, an unapproved rule or silently empty evidence."""
    tables = Warehouse.reading(spark, sf_dir)
    return scoring.audit_recommendations(
        tables["triage_recommendations"], tables["runbook_rules"]
    )


def _record_decisions(warehouse: Warehouse, run_id: str) -> DataFrame:
    return job.record_decisions(
        warehouse,
        new_incidents(warehouse["incidents"]),
        warehouse["runbook_rules"],
        run_id,
    )
