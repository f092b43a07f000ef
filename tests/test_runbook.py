import pytest

from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    index_by_key,
    make_df,
    table,
)
from watchfloor import GUEST, Caller
from watchfloor.plans.validation import find_plan_problems
from watchfloor.runbook import queries
from watchfloor.runbook.duckdb_sql import MINED_RULES
from watchfloor.runbook.features import extract_features
from watchfloor.runbook.job import NoSoundRules, build_runbook, propose_rules
from watchfloor.runbook.review import apply_decisions, approve_all


def cases(spark, *notes):
    rows = (
        {"investigation_id": str(index), "detailed_notes": text}
        for index, text in enumerate(notes)
    )
    return table(spark, "investigations", *rows)


def decisions(spark, *rows):
    return make_df(spark, "rule_id string, status string", rows)


@pytest.fixture
def reviewed(spark, warehouse):
    rules = [
        {"rule_id": "P", "name": "kept", "status": "proposed"},
        {
            "rule_id": "A",
            "name": "kept",
            "status": "approved",
            "reviewed_by": "earlier",
            "reviewed_at": at(1),
        },
    ]
    warehouse.replace("runbook_rules", table(spark, "runbook_rules", *rules))
    return warehouse.as_caller(Caller("lead", privileged=True))


def review_state(warehouse):
    return index_by_key(
        warehouse["runbook_rules"],
        "rule_id",
        "name",
        "status",
        "reviewed_by",
        "reviewed_at",
    )


def test_extracts_features_regardless_of_case_separator_or_position(spark):
    notes = (
        "log line\n" * 20_000
        + "MFA-Fatigue and xdata stagingx. Manual Review. Outcome: \tall\nwell . Outcome: no."
    )
    features_df = extract_features(cases(spark, notes, "Outcome: unfinished", None))
    assert index_by_key(
        features_df, "investigation_id", "symptoms", "containment_actions", "outcome"
    ) == {
        "0": (("data_staging", "mfa_fatigue"), ("manual_review",), "all\nwell"),
        "1": ((), (), None),
        "2": ((), (), None),
    }


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_mined_runbook_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rules_df = queries.runbook_build(spark, data_dir)
    assert_matches_sql(rules_df.drop("rule_id", "action_plan"), MINED_RULES, data_dir)
    assert [row.rule_id for row in rules_df.collect()] == [
        f"RB-00{n}" for n in range(1, rules_df.count() + 1)
    ]
    assert find_plan_problems(rules_df).isEmpty()


def test_build_runbook_overwrites_approved_rules(spark, reviewed):
    notes = (
        "geo_velocity, so cleared_no_action",
        "geo_velocity",
        "geo_velocity with mfa_fatigue",
        "nothing",
    )
    reviewed.replace("investigations", cases(spark, *notes))
    build_runbook(reviewed)
    rules_df = reviewed["runbook_rules"]
    expected = {"RB-001": ("account_takeover", 1, 0), "RB-002": ("benign", 2, 0.5)}
    assert (
        index_by_key(
            rules_df, "rule_id", "scenario_hint", "evidence_count", "confidence"
        )
        == expected
    )
    audit_df = rules_df.selectExpr(
        "status", "created_by", "created_at IS NOT NULL", "reviewed_by", "reviewed_at"
    )
    assert to_multiset(audit_df.distinct()) == to_multiset(
        [("proposed", "runbook-builder", True, None, None)]
    )
    assert reviewed["investigation_features"].count() == 4


def test_preserves_existing_runbook_when_no_rules_are_valid(spark, reviewed):
    before = review_state(reviewed)
    with pytest.raises(NoSoundRules):
        propose_rules(
            reviewed,
            table(spark, "runbook_rules", {"rule_id": "X", "action_plan": "[1]"}),
        )
    assert index_by_key(
        reviewed["dropped_rules"], "rule_id", "action_plan", "problems"
    ) == {"X": ("[1]", ("empty_plan",))}
    reviewed.replace("investigations", cases(spark, "no symptom here"))
    with pytest.raises(NoSoundRules):
        build_runbook(reviewed)
    assert review_state(reviewed) == before


def test_approve_all_updates_only_proposed_rules_and_is_idempotent(reviewed):
    for day in (2, 3):
        approve_all(reviewed, at(day))
    assert review_state(reviewed) == {
        "P": ("kept", "approved", "lead", at(2)),
        "A": ("kept", "approved", "earlier", at(1)),
    }


def test_decision_can_override_previous_review(spark, reviewed):
    apply_decisions(
        reviewed,
        decisions(spark, ("A", "rejected"), ("A", "rejected"), ("unknown", "approved")),
        at(2),
    )
    assert review_state(reviewed) == {
        "P": ("kept", "proposed", None, None),
        "A": ("kept", "rejected", "lead", at(2)),
    }


@pytest.mark.parametrize(
    "bad", [[("A", "proposed")], [("A", None)], [("A", "approved"), ("A", "rejected")]]
)
def test_invalid_decision_rejects_entire_batch(spark, reviewed, bad):
    before = review_state(reviewed)
    with pytest.raises(ValueError, match="decision on A"):
        apply_decisions(reviewed, decisions(spark, ("P", "approved"), *bad))
    assert review_state(reviewed) == before


def test_review_requires_privileged_caller(spark, reviewed):
    with pytest.raises(PermissionError):
        approve_all(reviewed.as_caller(GUEST))
    with pytest.raises(PermissionError):
        apply_decisions(reviewed.as_caller(GUEST), decisions(spark, ("P", "approved")))
