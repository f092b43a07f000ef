import json

import pytest

from tests.support import to_multiset, index_by_key, make_df, table
from watchfloor import Warehouse
from watchfloor.plans.binding import INCIDENT_FIELDS, resolve_plan_arguments
from watchfloor.plans.repair import repair_plans, repair_and_validate_rules
from watchfloor.plans.validation import find_plan_problems


def step(action, **args):
    return {"action": action, "args": args}


def make_rule_with_plan(spark, plan):
    return table(
        spark, "runbook_rules", {"rule_id": "R", "action_plan": json.dumps(plan)}
    )


DECISION = step("recommend_action", play="manual_review")


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        ([step("get_account_risk", account_id="$incident.account_id"), DECISION], []),
        ([step("pivot_indicator", indicator="$steps.enrich_indicator.indicator")], []),
        ([], [(None, "empty_plan", None)]),
        (DECISION, [(None, "empty_plan", None)]),
        (
            ["text", step("frobnicate", x="$nothing"), DECISION],
            [(0, "not_an_object", None), (1, "unknown_action", None)],
        ),
        (
            [{"action": "blast_radius", "args": ["x"]}],
            [(0, "args_not_an_object", None)],
        ),
        ([{"action": "recommend_action", "args": []}], [(0, "play_not_allowed", None)]),
        (
            [
                step(
                    "recommend_action",
                    play="unplug_everything",
                    rationale="$incident.scenario_label",
                )
            ],
            [(0, "play_not_allowed", None), (0, "unresolvable_ref", "rationale")],
        ),
    ],
)
def test_plan_validation(spark, plan, expected):
    assert to_multiset(
        find_plan_problems(make_rule_with_plan(spark, plan)).drop("rule_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        ([step("frobnicate"), None, DECISION], [DECISION]),
        (
            [step("enrich_indicator", account_id="x")],
            [step("enrich_indicator", indicator="$incident.indicator_value")],
        ),
        (
            [
                step(
                    "get_account_risk",
                    indicator="x",
                    account="$incident.account",
                    limit=25,
                    more={"a": ["25"]},
                )
            ],
            [
                step(
                    "get_account_risk",
                    account_id="$incident.account_id",
                    account="$incident.account_id",
                    limit=25,
                    more={"a": ["25"]},
                )
            ],
        ),
        (
            [
                {
                    **step(
                        "recommend_action",
                        play="p",
                        rationale='say "hi"',
                        incident="$incident.id",
                    ),
                    "when": 'a == "b"',
                }
            ],
            [
                {
                    **step("recommend_action", play="p", rationale='say "hi"'),
                    "when": 'a == "b"',
                }
            ],
        ),
        ([{"action": "blast_radius", "args": "x"}, DECISION], []),
    ],
)
def test_plan_repair(spark, plan, expected):
    assert (
        json.loads(repair_plans(make_rule_with_plan(spark, plan)).first().action_plan)
        == expected
    )


def test_repair_is_idempotent_and_retained_plans_are_valid(spark, awkward_tables):
    rules_df = Warehouse.reading(spark, awkward_tables)["runbook_rules"]
    repaired_df = repair_plans(rules_df).select("rule_id", "action_plan")
    assert to_multiset(
        repair_plans(repaired_df).select("rule_id", "action_plan")
    ) == to_multiset(repaired_df)
    assert find_plan_problems(
        repair_and_validate_rules(rules_df).where("kept")
    ).isEmpty()


def test_plan_arguments_resolve_incident_fields_except_label(spark):
    schema = ", ".join(
        f"{name} string"
        for name in (*INCIDENT_FIELDS, "scenario_label", "matched_rule_id")
    )
    incident = {
        "incident_id": "I",
        "account_id": "A",
        "scenario_label": "benign",
        "matched_rule_id": "R",
    }
    args = {
        "field": ("$incident.account_id", "A"),
        "null_field": ("$incident.indicator_value", None),
        "label": ("$incident.scenario_label", None),
        "earlier": ("$steps.enrich_indicator.family", None),
        "literal": ("costs 5 $", "costs 5 $"),
        "other": ([1, "a"], '[1,"a"]'),
    }
    rules_df = make_rule_with_plan(
        spark, [step("blast_radius", **{name: raw for name, (raw, _) in args.items()})]
    )
    resolved_df = resolve_plan_arguments(make_df(spark, schema, [incident]), rules_df)
    assert index_by_key(resolved_df, "arg_name", "value") == {
        name: expected for name, (_, expected) in args.items()
    }
