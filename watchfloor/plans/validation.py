"""Validate action plans and report the problems that would prevent them from running."""

from pyspark.sql import DataFrame

from watchfloor.functions.jsontext import decode_json_string
from watchfloor.functions.sql import sql_string_list
from watchfloor.plans.steps import with_steps
from watchfloor.vocabulary import ACTIONS, DECISION_ACTION, PLAYS

# The incident fields that a drafted plan may reference, and the prefix for references to earlier steps.
INCIDENT_REFERENCES = (
    "$incident.indicator_value",
    "$incident.account_id",
    "$incident.indicator_type",
    "$incident.incident_id",
)
STEP_REFERENCE_PREFIX = "$steps."


def problems(steps: str) -> str:
    """Build a SQL array of ``(step_no, problem, arg_name)`` for the problems in ``steps``; empty for a valid plan.

    A malformed step or a step with an unknown action is reported only once. A plan without a decision is valid.
    """
    is_unresolvable = (
        f"startswith(text, '$') AND NOT startswith(text, '{STEP_REFERENCE_PREFIX}') "
        f"AND text NOT IN ({sql_string_list(INCIDENT_REFERENCES)})"
    )
    decoded_args = (
        f"transform_values(step.args, (name, json) -> {decode_json_string('json')})"
    )
    unresolvable_args = f"coalesce(map_keys(map_filter({decoded_args}, (name, text) -> {is_unresolvable})), array())"
    play = decode_json_string("step.args['play']")
    is_invalid_play = f"step.action = '{DECISION_ACTION}' AND ({play} IN ({sql_string_list(PLAYS)})) IS NOT TRUE"
    step_problems = f"""CASE
        WHEN NOT step.is_object THEN array({_problem_expr("not_an_object")})
        WHEN (step.action IN ({sql_string_list(ACTIONS)})) IS NOT TRUE THEN array({_problem_expr("unknown_action")})
        WHEN step.bad_args THEN array({_problem_expr("args_not_an_object")})
        ELSE concat(transform({unresolvable_args}, name -> {_problem_expr("unresolvable_ref", arg_name="name")}),
                    if({is_invalid_play}, array({_problem_expr("play_not_allowed")}), array()))
        END"""
    empty_plan_problem = _problem_expr("empty_plan", step_no="int(NULL)")
    return f"if(size({steps}) > 0, flatten(transform({steps}, step -> {step_problems})), array({empty_plan_problem}))"


def find_plan_problems(rules: DataFrame) -> DataFrame:
    """Return one row per validation problem in the rules' plans. Valid rules produce no rows."""
    return with_steps(rules).selectExpr("rule_id", f"inline({problems('steps')})")


def _problem_expr(
    problem: str, step_no: str = "step.step_no", arg_name: str = "string(NULL)"
) -> str:
    return f"named_struct('step_no', {step_no}, 'problem', '{problem}', 'arg_name', {arg_name})"
