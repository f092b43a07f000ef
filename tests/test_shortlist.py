"""Tests comparing the review shortlist with hand-computed results and an incident-level greedy set cover."""

import random

import pytest

from tests.support import LARGE_DATA_CONF, settings, table
from watchfloor.runbook.mining import action_plan
from watchfloor.runbook.shortlist import consolidate, shortlist
from watchfloor.vocabulary import EXPECTED_PLAYS


def run_shortlist(spark, rules, incidents, limit=10, pick=shortlist):
    """Return the shortlist of ``(rule_id, status, pattern, play)`` rules for ``(narrative, label)`` incidents."""
    rule_rows = (
        {
            "rule_id": rule_id,
            "status": status,
            "symptom_pattern": pattern,
            "action_plan": action_plan([], play),
        }
        for rule_id, status, pattern, play in rules
    )
    incident_rows = (
        {"narrative": narrative, "scenario_label": label}
        for narrative, label in incidents
    )
    shortlist_df = pick(
        table(spark, "runbook_rules", *rule_rows),
        table(spark, "incidents", *incident_rows),
        limit,
    )
    return list(map(tuple, shortlist_df.orderBy("position", "rule_id").collect()))


def test_scores_rules_by_marginal_coverage(spark, new_scratch):
    rules = [
        ("in use", "approved", "mfa_fatigue", "forced_password_reset"),
        ("broad", "proposed", "sim_swap, Port Out", "manual_review"),
        ("copy of broad", "proposed", "port-out,sim_swap,", "manual_review"),
        ("overlapping", "proposed", "sim_swap, dns_tunnel", "manual_review"),
        (
            "poaching",
            "proposed",
            "sim_swap, port_out, dns_tunnel, mfa_fatigue",
            "manual_review",
        ),
        ("mistaken", "proposed", "usb_copy", "rate_limited"),
        ("bad play", "proposed", "usb_copy, sim_swap, port_out, dns_tunnel", "shrug"),
        ("turned down", "rejected", "usb_copy", "manual_review"),
        ("no tokens", "proposed", None, "manual_review"),
    ]
    incidents = [
        *[("a SIM swap and a port-out", "insider_activity")] * 3,
        *[("port out", "unclear")] * 3,
        ("sim swap", "benign"),
        *[("dns tunnel", None)] * 2,
        *[("usb copy", "insider_activity")] * 4,
        *[("mfa fatigue", "account_takeover")] * 3,
        ("mfa fatigue after a port out", "account_takeover"),
        (None, None),
    ]
    expected = [
        (1, "broad", "manual_review", 7, 3, 1, 1),
        (2, "overlapping", "manual_review", 2, 0, 0, 0),
    ]
    assert run_shortlist(spark, rules, incidents) == expected
    assert not new_scratch()


def test_superset_of_approved_rule_adds_no_risk_and_can_replace_it(spark):
    rules = [
        ("narrow", "approved", "off_hours_admin", "manual_review"),
        ("wider", "proposed", "off_hours_admin, data_staging", "manual_review"),
        ("sole", "approved", "mfa_fatigue", "forced_password_reset"),
    ]
    incidents = [
        *[("off hours admin", "insider_activity")] * 4,
        *[("off hours admin", "benign")] * 2,
        ("data staging", "insider_activity"),
        ("mfa fatigue", "account_takeover"),
    ]
    assert run_shortlist(spark, rules, incidents) == [
        (1, "wider", "manual_review", 1, 1, 0, 0)
    ]
    assert run_shortlist(spark, rules, incidents, pick=consolidate) == [
        (None, "narrow", None, None, None, None, None, "withdraw"),
        (1, "wider", "manual_review", 7, 5, 2, 0, "approve"),
        (2, "sole", "forced_password_reset", 1, 1, 0, 0, "keep"),
    ]


@pytest.mark.parametrize("length", [2, 10])
def test_shortlist_matches_incident_level_greedy_set_cover(spark, length):
    rng = random.Random(5)
    tokens = [f"sign_{letter}" for letter in "abcdefghijklmnop"]
    labels = ["benign", "insider_activity", *["unclear", None] * 3]
    incidents = [
        (rng.sample(tokens, rng.randrange(3)), rng.choice(labels)) for _ in range(400)
    ]
    drafts = {
        f"R{n:02}": (set(rng.sample(tokens, 2)), EXPECTED_PLAYS[rng.choice(labels[:2])])
        for n in range(40)
    }
    approved_tokens = set(tokens[:3])

    def count_matches(rule_id, incident_subset):
        symptoms, play = drafts[rule_id]
        true_plays = [
            EXPECTED_PLAYS.get(label)
            for mentions, label in incident_subset
            if symptoms & set(mentions)
        ]
        return (
            len(true_plays),
            true_plays.count(play),
            len(true_plays) - true_plays.count(play) - true_plays.count(None),
        )

    covered = [incident for incident in incidents if approved_tokens & set(incident[0])]
    uncovered, expected = [
        incident for incident in incidents if not approved_tokens & set(incident[0])
    ], []
    for position in range(1, length + 1):
        counts = {
            rule_id: (
                *count_matches(rule_id, uncovered),
                count_matches(rule_id, covered)[2],
            )
            for rule_id in drafts
        }
        gains = {
            rule_id: matched - 2 * wrong - at_risk
            for rule_id, (matched, _, wrong, at_risk) in counts.items()
        }
        best_rule_id = max(gains, key=gains.get)
        if gains[best_rule_id] > 0:
            expected.append(
                (position, best_rule_id, drafts[best_rule_id][1], *counts[best_rule_id])
            )
            uncovered = [
                incident
                for incident in uncovered
                if not drafts[best_rule_id][0] & set(incident[0])
            ]

    rules = [
        (rule_id, "proposed", ",".join(symptoms), play)
        for rule_id, (symptoms, play) in drafts.items()
    ]
    rules.append(("A", "approved", ",".join(approved_tokens), "mfa_enforced"))
    with settings(spark, LARGE_DATA_CONF):
        assert (
            run_shortlist(
                spark,
                rules,
                [(". ".join(mentions), label) for mentions, label in incidents],
                length,
            )
            == expected
        )
    assert len(expected) >= min(length, 5)
