"""Tests for rule induction from investigations and coverage gaps. Notes, narratives and new symptoms are synthetic."""

import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import to_multiset, index_by_key, make_df, table
from watchfloor import GUEST, Warehouse
from watchfloor.plans.binding import with_plan_summary
from watchfloor.plans.validation import find_plan_problems
from watchfloor.runbook.induction import (
    InductionConfig,
    find_emerging_terms,
    induce_rules,
)
from watchfloor.runbook.job import NoSoundRules
from watchfloor.runbook.mining import action_plan
from watchfloor.runbook.review import NoApprovedRules, apply_decisions
from watchfloor.tools.sql_functions import TOOL_TABLES
from watchfloor.triage.gaps import extend_runbook
from watchfloor.triage.job import triage_uncovered
from watchfloor.triage.loop import learn_runbook, run_feedback_loop
from watchfloor.triage.queries import (
    runbook_extension,
    runbook_feedback_loop,
    runbook_holdout,
)
from watchfloor.vocabulary import EXPECTED_PLAYS, INVESTIGATIVE_STEPS, PLAYS, SYMPTOMS

NOTES = [
    *[
        "SIM swap and port-out request. Ran blast_radius and get_account_risk, then session revoked."
    ]
    * 3,
    "sim_swap with port_out_request. Ran blast_radius, then rate_limited.",
    *["mfa_fatigue and impossible_travel: forced_password_reset"] * 2,
    "mfa_fatigue, after get_account_risk: forced_password_reset",
    "malware_callback: account_suspended",
    "data_staging, and nothing was done",
]
NARRATIVES = {
    "known": ("mfa fatigue", "new"),
    "both": ("SIM_Swap, then port_out_request", "new"),
    "spaced": ("a sim swap", "new"),
    "earlier": ("port_out_request", "uncovered"),
    "unseen": ("badge_cloned", "uncovered"),
    "vague": (None, "new"),
    "handled": ("sim_swap and never_a_gap", "triaged"),
}


def investigations(spark, notes):
    return table(spark, "investigations", *({"detailed_notes": text} for text in notes))


def make_incidents(spark, narratives):
    return table(spark, "incidents", *({"narrative": text} for text in narratives))


@pytest.fixture
def history(spark, warehouse):
    existing_rule = {
        "rule_id": "OLD",
        "symptom_pattern": "mfa_fatigue",
        "action_plan": action_plan([], "mfa_enforced"),
    }
    incidents = (
        {
            "incident_id": key,
            "narrative": text,
            "status": status,
            "indicator_value": "x.example",
        }
        for key, (text, status) in NARRATIVES.items()
    )
    rows_by_table = {
        "incidents": incidents,
        "runbook_rules": [existing_rule | {"status": "approved"}],
    }
    for name, rows in (dict.fromkeys(TOOL_TABLES, ()) | rows_by_table).items():
        warehouse.replace(name, table(spark, name, *rows).coalesce(1))
    warehouse.replace("investigations", investigations(spark, NOTES).coalesce(1))
    return warehouse


def test_emerging_terms_count_once_per_narrative_with_inclusive_min_support(spark):
    narratives = [
        "A_b a_B 9x_y9",
        "a_b _lead trail_ ___ plain",
        "x_y-é_z",
        *[None] * 197,
    ]
    term_counts = index_by_key(
        find_emerging_terms(make_incidents(spark, narratives)), "token", "incidents"
    )
    assert term_counts == {"a_b": 2, "x_y": 2, "_lead": 1, "trail_": 1, "_z": 1}
    assert index_by_key(
        find_emerging_terms(make_incidents(spark, [*narratives, ""])),
        "token",
        "incidents",
    ) == {"a_b": 2, "x_y": 2}


def test_feedback_loop_learns_rules_for_new_symptoms_and_closes_coverage_gaps(history):
    feedback = run_feedback_loop(history, InductionConfig(min_rules=1))
    columns = (
        "symptom_pattern",
        "evidence_count",
        "play",
        "confidence",
        "actions",
        "recovered",
    )
    other_symptoms = ", ".join(
        sorted(set(SYMPTOMS) - {"mfa_fatigue", "impossible_travel", "malware_callback"})
    )
    recommend_only = ("recommend_action",)
    with_tools = ("blast_radius", "get_account_risk", "recommend_action")
    assert index_by_key(with_plan_summary(feedback.rules), "rule_id", *columns) == {
        "RB-001": (
            "port_out_request, sim_swap",
            4,
            "session_revoked",
            0.75,
            with_tools,
            3,
        ),
        "RB-002": (
            "impossible_travel, mfa_fatigue",
            3,
            "forced_password_reset",
            1.0,
            recommend_only,
            0,
        ),
        "RB-003": ("badge_cloned", 0, "manual_review", 0.0, recommend_only, 1),
        "RB-004": ("malware_callback", 1, "account_suspended", 1.0, recommend_only, 0),
        "RB-005": (other_symptoms, 1, "manual_review", 0.0, recommend_only, 0),
    }
    assert find_plan_problems(feedback.rules).isEmpty()
    assert (feedback.uncovered_before, feedback.uncovered_after) == (5, 1)
    assert [
        row.incident_id
        for row in history["incidents"].where("status <> 'triaged'").collect()
    ] == ["vague"]

    recommendations_df = history["triage_recommendations"]
    new_matches = {
        "both": "RB-001",
        "spaced": "RB-001",
        "earlier": "RB-001",
        "unseen": "RB-003",
    }
    assert index_by_key(recommendations_df, "incident_id", "matched_rule_id") == {
        "known": "OLD",
        **new_matches,
    }
    assert index_by_key(recommendations_df, "incident_id", "evidence_calls.row_count")[
        "both"
    ] == (1, 0)


def test_learned_rules_require_approval_and_invalid_rules_leave_runbook_unchanged(
    history, monkeypatch
):
    with pytest.raises(PermissionError):
        run_feedback_loop(history.as_caller(GUEST))
    with monkeypatch.context() as patch, pytest.raises(NoSoundRules):
        patch.setattr(
            "watchfloor.runbook.induction.action_plan", lambda tools, play: "[]"
        )
        learn_runbook(history, InductionConfig(1, 1))
    assert to_multiset(history["runbook_rules"].select("rule_id")) == to_multiset(
        [("OLD",)]
    )
    assert to_multiset(
        learn_runbook(history, InductionConfig(2, 2)).select("status")
    ) == {("proposed",): 2}
    with pytest.raises(NoApprovedRules):
        triage_uncovered(history)


def test_extend_runbook_preserves_approvals_and_skips_duplicate_proposals(
    spark, history
):
    # Cases where the new symptom co-occurs with a known one mostly use the known symptom's play and must be excluded.
    history.append(
        "investigations",
        investigations(spark, ["sim_swap and mfa_fatigue: mfa_enforced"] * 9),
    )
    multi_match = {
        "incident_id": "contested",
        "narrative": "mfa_fatigue, sim_swap, port_out_request",
        "status": "new",
    }
    history.append("incidents", table(spark, "incidents", multi_match))
    history.append(
        "runbook_rules",
        table(spark, "runbook_rules", {"rule_id": "RB-999", "status": "rejected"}),
    )
    columns = ("symptom_pattern", "evidence_count", "play", "recovered", "diverted")
    assert index_by_key(
        with_plan_summary(extend_runbook(history)), "rule_id", *columns
    ) == {
        "RB-1000": ("port_out_request, sim_swap", 4, "session_revoked", 3, 1),
        "RB-1001": ("badge_cloned", 0, "manual_review", 1, 0),
    }
    statuses = {
        "OLD": "approved",
        "RB-999": "rejected",
        "RB-1000": "proposed",
        "RB-1001": "proposed",
    }
    assert index_by_key(history["runbook_rules"], "rule_id", "status") == statuses

    decisions = {"RB-1000": "approved", "RB-1001": "rejected"}
    apply_decisions(
        history, make_df(spark, "rule_id string, status string", decisions.items())
    )
    assert extend_runbook(history).isEmpty()
    assert (
        index_by_key(history["runbook_rules"], "rule_id", "status")
        == statuses | decisions
    )


def test_tokens_beyond_rule_limit_merge_into_rule_with_same_play(spark):
    notes = [
        *["api_token_abuse: rate_limited"] * 3,
        "credential_stuffing: rate_limited",
        "data_staging: manual_review",
    ]
    rules_df = induce_rules(
        investigations(spark, notes), make_incidents(spark, []), InductionConfig(1, 2)
    )
    patterns = index_by_key(rules_df, "rule_id", "symptom_pattern")
    assert (
        len(patterns) == 2
        and patterns["RB-001"] == "api_token_abuse, credential_stuffing"
    )


def test_all_symptoms_are_assigned_to_rules_on_empty_input(spark):
    rules = induce_rules(investigations(spark, []), make_incidents(spark, [])).collect()
    assert len(rules) == 6
    assert sorted(
        token for rule in rules for token in rule.symptom_pattern.split(", ")
    ) == sorted(SYMPTOMS)


def fold(text):
    return re.sub("[ -]", "_", (text or "").lower())


def reference_rule_matches(rules, texts):
    token_sets = [
        {fold(token.strip()) for token in (rule.symptom_pattern or "").split(",")}
        - {""}
        for rule in rules
    ]
    rule_counts = Counter(token for tokens in token_sets for token in tokens)
    for text in map(fold, texts):
        scores = [
            sum(Fraction(1, rule_counts[token]) for token in tokens if token in text)
            for tokens in token_sets
        ]
        candidates = (
            (-score, -(rule.evidence_count or 0), rule.rule_id, rule)
            for score, rule in zip(scores, rules)
        )
        yield min(candidates)[-1] if any(scores) else None


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables"])
def test_feedback_loop_matches_reference_implementation(spark, request, folder):
    tables = Warehouse.reading(spark, request.getfixturevalue(folder))
    rules = sorted(runbook_feedback_loop(spark, tables.source).collect())
    incidents = tables["incidents"].collect()
    approved = tables["runbook_rules"].where("status = 'approved'").collect()
    initial_matches = zip(
        incidents,
        reference_rule_matches(approved, (row.narrative for row in incidents)),
    )
    uncovered = [
        row.narrative or ""
        for row, rule in initial_matches
        if row.status == "uncovered" or row.status == "new" and not rule
    ]
    term_counts = Counter(
        term
        for text in uncovered
        for term in {term.lower() for term in re.findall("[A-Za-z_]+", text)}
    )
    terms = {
        term
        for term, count in term_counts.items()
        if "_" in term and term.strip("_") and 200 * count >= len(uncovered)
    }

    assert [rule.rule_id for rule in rules] == [
        f"RB-{n + 1:03}" for n in range(len(rules))
    ] and 6 <= len(rules) <= 10
    assert sorted(
        token for rule in rules for token in rule.symptom_pattern.split(", ")
    ) == sorted({*SYMPTOMS, *terms})
    cases = [
        fold(f"{row.summary or ''}\n{row.detailed_notes or ''}")
        for row in tables["investigations"].collect()
    ]
    recovered = Counter(
        rule.rule_id for rule in reference_rule_matches(rules, uncovered) if rule
    )
    for rule in rules:
        evidence = [
            text
            for text in cases
            if any(token in text for token in rule.symptom_pattern.split(", "))
        ]
        action_counts = Counter(
            name
            for text in evidence
            for name in (*PLAYS, *INVESTIGATIVE_STEPS)
            if name in text
        )
        play = max(
            sorted(set(PLAYS) & action_counts.keys()),
            key=action_counts.get,
            default="manual_review",
        )
        actions = [
            *sorted(
                step
                for step in INVESTIGATIVE_STEPS
                if 2 * action_counts[step] > len(evidence)
            ),
            "recommend_action",
        ]
        assert rule[2:] == (
            len(evidence),
            play,
            action_counts[play] / max(len(evidence), 1),
            actions,
            recovered[rule.rule_id],
        )

    if len(cases) >= 1_000:
        labelled = [row for row in incidents if row.scenario_label in EXPECTED_PLAYS]
        matches = zip(
            labelled, reference_rule_matches(rules, (row.narrative for row in labelled))
        )
        is_correct = [
            rule.play == EXPECTED_PLAYS[row.scenario_label]
            for row, rule in matches
            if rule
        ]
        assert (
            sum(is_correct) >= 0.75 * len(is_correct)
            and terms - set(SYMPTOMS)
            and recovered
        )


def test_runbook_extension_is_greedy_and_matches_reference_counts(spark, sample_tables):
    tables = Warehouse.reading(spark, sample_tables)
    new_rules = sorted(runbook_extension(spark, sample_tables).collect())
    approved = tables["runbook_rules"].where("status = 'approved'").collect()
    texts = [
        fold(row.narrative)
        for row in tables["incidents"].where("status IN ('new', 'uncovered')").collect()
    ]
    match_pairs = list(
        zip(
            reference_rule_matches(approved, texts),
            reference_rule_matches([*approved, *new_rules], texts),
        )
    )
    match_counts = Counter(
        (after.rule_id, before is None) for before, after in match_pairs if after
    )
    assert [(rule.recovered, rule.diverted) for rule in new_rules] == [
        (match_counts[rule.rule_id, True], match_counts[rule.rule_id, False])
        for rule in new_rules
    ]

    uncovered = [
        text for text, (before, _) in zip(texts, match_pairs) if before is None
    ]
    token_groups = [rule.symptom_pattern.split(", ") for rule in new_rules]
    assert token_groups
    for i, group in enumerate(token_groups):
        coverage = {
            token: sum(token in text for text in uncovered)
            for tokens in token_groups[i:]
            for token in tokens
        }
        assert max(coverage[token] for token in group) == max(coverage.values()) > 0
        uncovered = [
            text for text in uncovered if not any(token in text for token in group)
        ]


def test_learned_rules_generalize_to_holdout_investigations(spark, sample_tables):
    rules = runbook_holdout(spark, sample_tables).collect()
    splits = ([], [])
    for row in Warehouse.reading(spark, sample_tables)["investigations"].collect():
        text = fold(f"{row.summary or ''}\n{row.detailed_notes or ''}")
        splits[zlib.crc32(row.investigation_id.encode()) % 5 == 0].append(text)
    train_texts, holdout_texts = splits
    matches = list(zip(holdout_texts, reference_rule_matches(rules, holdout_texts)))
    for rule in rules:
        matched_texts = [text for text, matched_rule in matches if matched_rule == rule]
        evidence_count = sum(
            any(token in text for token in rule.symptom_pattern.split(", "))
            for text in train_texts
        )
        assert (rule.evidence_count, rule.unseen) == (
            evidence_count,
            len(matched_texts),
        )
        assert rule.followed == sum(rule.play in text for text in matched_texts)

    hits = sum(rule.followed for rule in rules)
    expected_hits = sum(rule.confidence * rule.unseen for rule in rules)
    majority_baseline = max(
        sum(play in text for text in holdout_texts) for play in PLAYS
    )
    assert (
        hits == pytest.approx(expected_hits, rel=0.1) and hits > 2 * majority_baseline
    )


def test_empty_tables_yield_no_extension_rules_or_holdout_cases(spark, empty_tables):
    assert runbook_extension(spark, empty_tables).collect() == []
    holdout_df = runbook_holdout(spark, empty_tables).select(
        "unseen", "followed", "unseen_confidence"
    )
    assert to_multiset(holdout_df) == {(0, 0, None): 6}
