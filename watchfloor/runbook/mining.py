"""Draft one rule for each threat scenario supported by past investigations."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from watchfloor.functions.measures import expected_play
from watchfloor.functions.sql import with_columns_evaluated_once, to_columns, map_lookup
from watchfloor.functions.text import sequence_id
from watchfloor.operators.ordered import top_n
from watchfloor.plans.repair import TOOL_ARGUMENTS
from watchfloor.vocabulary import DECISION_ACTION, SCENARIOS, TOOL_PARAMETERS, Scenario


def rule_id(position: str) -> str:
    """Build a SQL expression for the id of the rule at ``position`` in the runbook."""
    return sequence_id("RB-", position, 3)


def best_scenario_expr(symptoms: str) -> str:
    """Build a SQL expression for the scenario that best matches an array of symptoms, or null if none matches.

    A symptom's weight is split evenly among the scenarios that include it. Weights are scaled to integers so
    that ties are exact. Ties are broken alphabetically.
    """
    scenarios_per_symptom = Counter(
        symptom for scenario in SCENARIOS for symptom in scenario.symptoms
    )
    scale = math.lcm(*scenarios_per_symptom.values())
    candidates = ["struct(0 AS score, 1 AS precedence, string(NULL) AS name)"]
    for index, scenario in enumerate(SCENARIOS):
        score = " + ".join(
            f"if(array_contains({symptoms}, '{symptom}'), {scale // scenarios_per_symptom[symptom]}, 0)"
            for symptom in scenario.symptoms
        )
        candidates.append(
            f"struct({score} AS score, {-index} AS precedence, '{scenario.name}' AS name)"
        )
    return f"greatest({', '.join(candidates)}).name"


def mine_rules(features: DataFrame) -> DataFrame:
    """Draft rules from the feature table, numbered in scenario name order.

    A rule's evidence is the number of investigations that support its scenario. Its confidence is the share
    of those investigations that took the scenario's play.
    """
    took_expected_play = (
        f"array_contains(containment_actions, {expected_play('scenario_hint')})"
    )
    support = (
        with_columns_evaluated_once(
            features, scenario_hint=best_scenario_expr("symptoms")
        )
        .where("scenario_hint IS NOT NULL")
        .groupBy("scenario_hint")
        .agg(
            *to_columns(
                "count(*) AS cases", f"count_if({took_expected_play}) AS followed"
            )
        )
    )

    def lookup_by_scenario(value_fn: Callable[[Scenario], str]) -> str:
        return map_lookup(
            "scenario_hint",
            {scenario.name: value_fn(scenario) for scenario in SCENARIOS},
        )

    return top_n(support, ["scenario_hint"], len(SCENARIOS)).selectExpr(
        f"{rule_id('position')} AS rule_id",
        f"{lookup_by_scenario(_format_title)} AS name",
        "scenario_hint",
        f"{lookup_by_scenario(lambda scenario: ', '.join(scenario.symptoms))} AS symptom_pattern",
        f"{lookup_by_scenario(scenario_plan)} AS action_plan",
        "format_string('%d of %d such investigations took this play.', followed, cases) AS rationale",
        "coalesce(try_cast(cases AS int), raise_error('too many cases for evidence_count')) AS evidence_count",
        "followed / cases AS confidence",
    )


def scenario_plan(scenario: Scenario) -> str:
    return action_plan(scenario.tools, scenario.play)


def action_plan(tools: Iterable[str], play: str) -> str:
    """Build a JSON plan that runs ``tools`` on the incident and then recommends ``play``."""
    steps = [
        {
            "action": tool,
            "args": {TOOL_PARAMETERS[tool]: TOOL_ARGUMENTS[TOOL_PARAMETERS[tool]]},
        }
        for tool in tools
    ]
    return json.dumps([*steps, {"action": DECISION_ACTION, "args": {"play": play}}])


def _format_title(scenario: Scenario) -> str:
    return scenario.name.replace("_", " ").capitalize()
