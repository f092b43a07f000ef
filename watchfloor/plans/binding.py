"""Extract the parts of a plan that triage uses, and bind plan arguments to an incident."""

from pyspark.sql import DataFrame

from watchfloor.functions.jsontext import json_to_text
from watchfloor.functions.sql import with_columns_evaluated_once, sql_string_list
from watchfloor.operators.joins import lookup_join
from watchfloor.plans.steps import last_step_expr, with_steps
from watchfloor.vocabulary import ACTIONS, DECISION_ACTION, TOOL_PARAMETERS

# Incident fields available to a plan. The ground-truth label is deliberately excluded.
INCIDENT_FIELDS = (
    "incident_id",
    "narrative",
    "indicator_value",
    "indicator_type",
    "account_id",
)


def bind_argument_expr(argument: str) -> str:
    """Build a SQL expression that resolves ``argument`` against the incident in the current row.

    References to anything but an incident field resolve to null. This includes ``$steps.`` references, because
    a tool returns a list of rows rather than a scalar.
    """
    when_clauses = " ".join(
        f"WHEN '$incident.{field}' THEN {field}" for field in INCIDENT_FIELDS
    )
    return f"CASE {argument} {when_clauses} ELSE if(startswith({argument}, '$'), NULL, {argument}) END"


def with_plan_summary(rules: DataFrame) -> DataFrame:
    """Add each plan's ``actions``, its decision's ``play`` and ``decision_rationale``, and its tool ``calls``.

    Each call holds a tool name and its unbound argument. If an action is repeated, its last step is used.
    """
    argument_expr = json_to_text("chosen.step.args[chosen.parameter]")
    last_steps = ", ".join(
        f"named_struct('step', {last_step_expr('steps', tool)}, 'parameter', '{parameter}')"
        for tool, parameter in TOOL_PARAMETERS.items()
    )
    tool_steps = f"filter(array({last_steps}), chosen -> chosen.step IS NOT NULL)"
    sorted_steps = f"array_sort({tool_steps}, (one, other) -> one.step.step_no - other.step.step_no)"
    summary_df = with_columns_evaluated_once(
        with_steps(rules),
        _decision=f"{last_step_expr('steps', DECISION_ACTION)}.args",
        calls=f"transform({sorted_steps}, chosen -> named_struct('tool', chosen.step.action, 'argument', {argument_expr}))",
    )
    return summary_df.selectExpr(
        "* EXCEPT (steps, _decision)",
        "steps.action AS actions",
        f"{json_to_text('_decision.play')} AS play",
        f"{json_to_text('_decision.rationale')} AS decision_rationale",
    )


def resolve_plan_arguments(matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matched incident, valid step and argument, with the argument's resolved value."""
    steps_df = with_steps(rules).selectExpr("rule_id AS matched_rule_id", "steps")
    step_args = f"""transform(map_entries(step.args), arg -> named_struct(
        'step_no', step.step_no, 'action', step.action, 'arg_name', arg.key, 'unbound', {json_to_text("arg.value")}))"""
    valid_steps = f"filter(steps, step -> step.action IN ({sql_string_list(ACTIONS)}) AND step.args IS NOT NULL)"
    plans_df = with_columns_evaluated_once(
        steps_df, arguments=f"flatten(transform({valid_steps}, step -> {step_args}))"
    ).drop("steps")
    return (
        lookup_join(matches, plans_df, ["matched_rule_id"])
        .selectExpr(*INCIDENT_FIELDS, "inline(arguments)")
        .selectExpr(
            "incident_id",
            "step_no",
            "action",
            "arg_name",
            f"{bind_argument_expr('unbound')} AS value",
        )
    )
