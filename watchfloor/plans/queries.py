"""Queries that inspect, validate and repair the action plans of all rules in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.jsontext import decode_json_string
from watchfloor.plans.repair import repair_plans
from watchfloor.plans.steps import explode_steps, with_steps
from watchfloor.plans.validation import find_plan_problems
from watchfloor.sources.warehouse import Warehouse


def plan_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per step of each rule's plan, including malformed steps."""
    return explode_steps(Warehouse.reading(spark, sf_dir)["runbook_rules"])


def plan_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per validation problem in the rules' plans. Valid rules produce no rows."""
    return find_plan_problems(Warehouse.reading(spark, sf_dir)["runbook_rules"])


def plan_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the repaired plans to a working copy of the rules table and return the stored steps."""
    warehouse = Warehouse.trial(spark, sf_dir)
    stored_df = warehouse.replace(
        "runbook_rules", repair_plans(warehouse["runbook_rules"])
    )
    key_value_expr = (
        f"concat(name, '=', coalesce({decode_json_string('args[name]')}, args[name]))"
    )
    steps_df = with_steps(stored_df).selectExpr("rule_id", "inline(steps)")
    return steps_df.selectExpr(
        "rule_id",
        "step_no",
        "action",
        f"transform(sort_array(map_keys(args)), name -> {key_value_expr}) AS args",
        "condition",
    )
