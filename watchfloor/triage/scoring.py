"""Score recommendations against ground-truth incident labels and audit individual recommendations."""

from pyspark.sql import DataFrame

from watchfloor.cases.evidence import EVIDENCE_ROW_COUNTS
from watchfloor.functions.measures import expected_play, percent
from watchfloor.functions.sql import (
    with_columns_evaluated_once,
    to_columns,
    sql_string_list,
)
from watchfloor.operators.joins import lookup_join
from watchfloor.runbook.review import approved_rules
from watchfloor.vocabulary import AGENT_NAME, PLAYS

# Minimum accuracy required for rule-driven triage, as a percentage.
ACCURACY_THRESHOLD = 80

_CORRECT_COUNT_EXPR = (
    f"count_if(recommended_play = {expected_play('scenario_label')}) AS correct"
)
_ACCURACY_PERCENT_EXPR = percent("correct", "triaged")


def accuracy_by(
    recommendations: DataFrame, incidents: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the recommendation count, correct count and accuracy percentage for each group."""
    labelled = lookup_join(
        recommendations,
        incidents.select("incident_id", "scenario_label"),
        ["incident_id"],
        "inner",
    )
    return (
        labelled.groupBy(*group_cols)
        .agg(*to_columns("count(*) AS triaged", _CORRECT_COUNT_EXPR))
        .selectExpr("*", f"{_ACCURACY_PERCENT_EXPR} AS pct")
    )


def play_confusion(recommendations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count recommendations by scenario and play, flagging each scenario's expected play."""
    return accuracy_by(
        recommendations, incidents, "scenario_label", "recommended_play"
    ).selectExpr(
        "scenario_label",
        "recommended_play",
        "triaged AS recommendations",
        "correct > 0 AS is_expected",
    )


def evaluate_accuracy_gate(
    scores: DataFrame, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Sum ``triaged`` and ``correct`` into one row and flag whether overall accuracy meets the threshold."""
    totals = scores.selectExpr(
        "coalesce(sum(triaged), 0) AS triaged", "coalesce(sum(correct), 0) AS correct"
    )
    return totals.selectExpr(
        "*",
        f"coalesce({_ACCURACY_PERCENT_EXPR}, 0) AS pct",
        f"pct >= {float(threshold)}D AS passed",
    )


def filter_rule_driven(recommendations: DataFrame) -> DataFrame:
    """Return runbook recommendations, excluding rows where ``recommended_by`` is the agent or null."""
    return recommendations.where(f"recommended_by <> '{AGENT_NAME}'")


def queue_accuracy(decisions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return a run's triaged, uncovered and correct incident counts and accuracy per scenario label."""
    labelled = decisions.join(
        incidents.select("incident_id", "scenario_label"), "incident_id"
    )
    count_exprs = to_columns(
        "count_if(status = 'triaged') AS triaged",
        "count_if(status = 'uncovered') AS uncovered",
        _CORRECT_COUNT_EXPR,
    )
    return (
        labelled.groupBy("scenario_label")
        .agg(*count_exprs)
        .selectExpr("*", f"{_ACCURACY_PERCENT_EXPR} AS pct")
    )


def audit_recommendations(recommendations: DataFrame, rules: DataFrame) -> DataFrame:
    """Check each recommendation for a disallowed play, an unapproved rule and empty evidence."""
    nonempty_tools_expr = (
        f"map_keys(map_filter({EVIDENCE_ROW_COUNTS}, (tool, length) -> length > 0))"
    )
    sorted_tools_expr = (
        f"coalesce(sort_array(array_distinct({nonempty_tools_expr})), array())"
    )
    recommendations_with_tools = with_columns_evaluated_once(
        recommendations, tools_with_rows=sorted_tools_expr
    )
    approved = approved_rules(rules).selectExpr(
        "rule_id AS matched_rule_id", "true AS approved"
    )
    return lookup_join(
        recommendations_with_tools, approved, ["matched_rule_id"]
    ).selectExpr(
        "recommendation_id",
        f"(recommended_play IN ({sql_string_list(PLAYS)})) IS TRUE AS play_allowed",
        "if(matched_rule_id IS NULL, NULL, approved IS TRUE) AS rule_approved",
        "tools_with_rows",
        "play_allowed AND rule_approved IS NOT FALSE AND size(tools_with_rows) > 0 AS passed",
    )
