"""Parse a JSON action plan into an array of step structs."""

from pyspark.sql import DataFrame

from watchfloor.functions.jsontext import elements, members, decode_json_string
from watchfloor.functions.sql import with_columns_evaluated_once
from watchfloor.vocabulary import DECISION_ACTION


def with_steps(rules: DataFrame) -> DataFrame:
    """Add ``steps``, parsed from ``action_plan``; null unless the plan is a JSON array.

    Elements are parsed independently, so a malformed step does not affect the others. Each step has:

    * ``step_no`` (0-based) and ``is_object``;
    * ``action`` and ``condition``, null unless they are strings;
    * ``args``, a map from argument name to raw JSON value, null unless the field is a JSON object;
    * ``bad_args``, true if ``args`` is present but is neither an object nor empty (null, false, 0, "" or []).
    """
    raw_args = "fields['args']"
    is_empty = f"""{raw_args} IS NULL OR {raw_args} IN ('null', 'false', '""', '[]') OR try_cast({raw_args} AS double) <=> 0"""
    step_struct = f"""named_struct(
        'step_no', step_no,
        'is_object', fields IS NOT NULL,
        'action', {decode_json_string("fields['action']")},
        'condition', {decode_json_string("fields['when']")},
        'args', {members(raw_args)},
        'bad_args', NOT ({is_empty} OR startswith({raw_args}, '{{')))"""
    field_maps = (
        f"transform({elements('action_plan')}, element -> {members('element')})"
    )
    return with_columns_evaluated_once(
        rules, steps=f"transform({field_maps}, (fields, step_no) -> {step_struct})"
    )


def last_step_expr(steps: str, action: str) -> str:
    """Build a SQL expression for the last step with ``action``, which overrides earlier ones; null if there is none."""
    return f"try_element_at(filter({steps}, step -> step.action = '{action}'), -1)"


def ends_in_decision(steps: str) -> str:
    """Build a SQL predicate that checks whether the final step is the decision action."""
    return f"try_element_at({steps}, -1).action <=> '{DECISION_ACTION}'"


def explode_steps(rules: DataFrame) -> DataFrame:
    """Return one row per element of each rule's plan."""
    steps_df = with_steps(rules).selectExpr(
        "rule_id", f"{ends_in_decision('steps')} AS ends_in_decision", "inline(steps)"
    )
    return steps_df.selectExpr(
        "rule_id",
        "step_no",
        "is_object",
        "action",
        "condition",
        "sort_array(map_keys(args)) AS arg_names",
        "ends_in_decision",
    )
