"""Repair common mistakes in drafted plans, then flag the rules whose plans pass validation."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.jsontext import encode_json_string
from watchfloor.functions.sql import (
    with_columns_evaluated_once,
    sql_string_list,
    quoted,
    map_lookup,
)
from watchfloor.plans.steps import ends_in_decision, with_steps
from watchfloor.plans.validation import problems
from watchfloor.vocabulary import ACTIONS, TOOL_PARAMETERS

# Shorthand incident references found in drafts, mapped to their canonical form.
REFERENCE_ALIASES = {
    "$incident.indicator": "$incident.indicator_value",
    "$incident.account": "$incident.account_id",
    "$incident.id": "$incident.incident_id",
}

# The required argument for each tool parameter.
TOOL_ARGUMENTS = {
    "indicator": "$incident.indicator_value",
    "account_id": "$incident.account_id",
}

DECISION_ARGUMENTS = ("play", "rationale")


def repair_plans(rules: DataFrame) -> DataFrame:
    """Rewrite each ``action_plan``, and add its repaired ``steps`` and a ``beyond_repair`` flag.

    Steps without a known action are dropped, reference aliases are expanded, each tool's parameter is set to the
    incident's indicator or account, and the decision keeps only its play and rationale. Arguments that are not
    a JSON object cannot be inferred, so such a plan is flagged ``beyond_repair`` and gets an empty step list.
    """
    known_steps_df = with_columns_evaluated_once(
        with_steps(rules),
        _known=f"filter(steps, step -> step.action IN ({sql_string_list(ACTIONS)}))",
    )
    repaired_step = f"""named_struct(
        'step_no', step_no,
        'is_object', true,
        'action', step.action,
        'condition', if(step.condition = '', NULL, step.condition),
        'args', {_repaired_arguments_expr()},
        'bad_args', false)"""
    is_unrepairable = "exists(_known, step -> step.bad_args) IS TRUE"
    repaired_df = with_columns_evaluated_once(
        known_steps_df.drop("steps"),
        beyond_repair=is_unrepairable,
        steps=f"if(_known IS NULL OR {is_unrepairable}, array(), transform(_known, (step, step_no) -> {repaired_step}))",
    )
    return repaired_df.drop("_known").withColumn(
        "action_plan", expr(_plan_json_expr("steps"))
    )


def repair_and_validate_rules(rules: DataFrame) -> DataFrame:
    """Repair and validate plans, adding ``problems``, ``kept``, ``step_count`` and ``ends_in_decision``.

    ``problems`` holds the sorted, distinct problem names. Valid rules get the repaired plan; invalid rules retain
    the original draft so that it can be corrected.
    """
    problem_names = f"sort_array(array_distinct(transform({problems('steps')}, found -> found.problem)))"
    repaired_df = repair_plans(rules.selectExpr("*", "action_plan AS _draft"))
    validated_df = with_columns_evaluated_once(
        repaired_df,
        problems=f"if(beyond_repair, array('args_not_an_object'), {problem_names})",
    )
    return validated_df.selectExpr(
        "* EXCEPT (action_plan, _draft, steps, beyond_repair)",
        "if(size(problems) = 0, action_plan, _draft) AS action_plan",
        "size(problems) = 0 AS kept",
        "size(steps) AS step_count",
        f"{ends_in_decision('steps')} AS ends_in_decision",
    )


def _repaired_arguments_expr() -> str:
    aliases = {
        json.dumps(alias): json.dumps(canonical)
        for alias, canonical in REFERENCE_ALIASES.items()
    }
    expanded_args = f"transform_values(coalesce(step.args, map()), (name, json) -> coalesce({map_lookup('json', aliases)}, json))"
    parameter = map_lookup("step.action", TOOL_PARAMETERS)
    override_clauses = " ".join(
        f"WHEN '{name}' THEN map('{name}', {quoted(json.dumps(value))})"
        for name, value in TOOL_ARGUMENTS.items()
    )
    arg_filter = f"if({parameter} IS NULL, name IN ({sql_string_list(DECISION_ARGUMENTS)}), name NOT IN ({sql_string_list(TOOL_ARGUMENTS)}))"
    return f"map_concat(CASE {parameter} {override_clauses} ELSE map() END, map_filter({expanded_args}, (name, json) -> {arg_filter}))"


def _plan_json_expr(steps: str) -> str:
    args_json = f"transform(map_entries(step.args), arg -> concat({encode_json_string('arg.key')}, ':', arg.value))"
    step_json = f"""concat(
        '{{"action":', {encode_json_string("step.action")},
        ',"args":{{', array_join({args_json}, ','), '}}',
        coalesce(concat(',"when":', {encode_json_string("step.condition")}), ''),
        '}}')"""
    return f"concat('[', array_join(transform({steps}, step -> {step_json}), ','), ']')"
