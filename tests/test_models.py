"""Tests for the LLM pipeline steps, using fake models and synthetic replies and chats."""

import json
from functools import partial

import pytest
from pyspark.errors import PythonException

from tests.support import to_multiset, index_by_key, make_df, table
from watchfloor import Policy
from watchfloor.models import replies
from watchfloor.models.agent import (
    RESULT_HEADING,
    Agent,
    investigate_and_recommend,
    answer_chats,
    investigate,
)
from watchfloor.models.extraction import extract_with_model
from watchfloor.models.prompting import ConcurrencyConfig, ask
from watchfloor.models.routing import route_with_model
from watchfloor.models.synthesis import draft_with_model
from watchfloor.runbook.job import build_runbook
from watchfloor.triage.job import run_triage


@pytest.mark.parametrize(
    "pace", [ConcurrencyConfig(), ConcurrencyConfig(tasks=3, concurrency=4)]
)
def test_each_row_gets_its_own_reply(spark, pace):
    replies_df = ask(
        spark.range(50),
        "",
        "string(id)",
        lambda prompt: prompt * 2 if prompt != "7" else {},
        pace,
    )
    assert index_by_key(replies_df, "id", "reply") == {
        n: None if n == 7 else str(n) * 2 for n in range(50)
    }


def test_model_exception_fails_job_instead_of_returning_empty_replies(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        ask(spark.range(1), "x", "NULL", lambda prompt: 1 / 0).collect()


def test_parses_play_and_rationale_from_reply(spark):
    expected = {
        'So: {"recommended_play": "rate_limited", "rationale": "a } \\"b\\"\\n"} Done.': (
            "rate_limited",
            'a } "b"\n',
        ),
        '{"recommended_play": "unplug_everything", "rationale": "why not"}': (
            None,
            "why not",
        ),
        '{"recommended_play": "mfa_enforced"}': ("mfa_enforced", ""),
        '{"recommended_play": "mfa_enforced"} or {"recommended_play": "rate_limited"}': (
            None,
            "",
        ),
        "no idea": (None, ""),
        None: (None, ""),
    }
    decisions_df = replies.with_decision(
        make_df(spark, "reply string", [(reply,) for reply in expected])
    )
    assert index_by_key(decisions_df, "reply", "play", "rationale") == expected


def test_resolves_incident_from_last_user_message(spark):
    chats_df = table(
        spark,
        "conversations",
        *[
            (1, 0, "user", "INC-1"),
            (1, 2, "user", "no, INC-0042 or INC-7"),
            (1, 3, "assistant", "INC-9"),
        ],
        *[(2, None, "user", "INC-1"), (2, 0, "user", " \tthe red one\n")],
        (3, 0, "User", "INC-0042"),
    )
    resolved_df = replies.resolve_requested_incidents(
        chats_df, table(spark, "incidents", {"incident_id": "INC-0042"})
    )
    expected = {1: ("INC-0042", True), 2: ("the red one", False), 3: ("", False)}
    assert index_by_key(resolved_df, "conv_id", "incident_ref", "found") == expected


def test_parse_draft_rules_applies_defaults_and_tolerates_invalid_types(spark):
    rules = [
        {"rule_id": "", "evidence_count": "many", "confidence": "0.5"},
        7,
        {"rule_id": "X", "action_plan": [{"a": 1}]},
    ]
    drafts_df = replies.parse_draft_rules(
        make_df(
            spark,
            "reply string",
            [(f"```json\n{json.dumps({'rules': rules})}```",), ("no",)],
        )
    )
    assert to_multiset(drafts_df) == to_multiset(
        [
            (1, "RB-001", "RB-001", "", "", "", 0, 0.5, None),
            (2, "RB-002", "RB-002", "", "", "", 0, 0.0, None),
            (3, "X", "X", "", "", "", 0, 0.0, '[{"a":1}]'),
        ]
    )


def test_model_generated_runbook_is_repaired_and_validated(spark, warehouse):
    def extractor(prompt):
        features = {
            "symptoms": ["mfa_fatigue", "invented"],
            "containment_actions": ["mfa_enforced"],
            "investigative_steps": 3,
        }
        return (
            json.dumps(features)
            if prompt.endswith("SUMMARY: \nNOTES: many prompts")
            else "no answer"
        )

    def drafter(prompt):
        top_pattern = json.loads(prompt.split("PATTERNS:\n")[1].splitlines()[0])
        plan = [
            {"action": "get_account_risk"},
            {"action": "recommend_action", "args": {"play": max(top_pattern["plays"])}},
        ]
        rule = {
            "rule_id": "R",
            "symptom_pattern": top_pattern["symptoms"],
            "evidence_count": top_pattern["support"],
        }
        return json.dumps(
            {
                "rules": [
                    {**rule, "action_plan": plan},
                    {**rule, "action_plan": "wait and see"},
                ]
            }
        )

    investigations = [
        {"investigation_id": str(n), "detailed_notes": "many prompts" if n else None}
        for n in range(4)
    ]
    warehouse.replace("investigations", table(spark, "investigations", *investigations))
    rules_df = build_runbook(
        warehouse,
        partial(extract_with_model, model=extractor),
        partial(draft_with_model, model=drafter),
    )
    assert index_by_key(
        rules_df, "rule_id", "symptom_pattern", "evidence_count", "status"
    ) == {"R": ("mfa_fatigue", 3, "proposed")}
    assert json.loads(rules_df.first().action_plan)[0]["args"] == {
        "account_id": "$incident.account_id"
    }
    assert index_by_key(warehouse["dropped_rules"], "rule_id", "problems") == {
        "R#2": ("empty_plan",)
    }
    assert index_by_key(
        warehouse["investigation_features"], "investigation_id", "symptoms", "raw_reply"
    )["0"] == (None, "no answer")


def test_routing_prompt_includes_approved_rules_and_narrative_but_not_label(spark):
    rules = [
        {"rule_id": rule_id, "status": status}
        for rule_id, status in (
            ("R2", "approved"),
            ("R1", "approved"),
            ("R3", "proposed"),
        )
    ]
    incident_df = table(
        spark, "incidents", {"narrative": "the story", "scenario_label": "secret_label"}
    )
    routed_df = route_with_model(
        incident_df,
        table(spark, "runbook_rules", *rules),
        lambda prompt: json.dumps({"rule_id": prompt}),
    )
    prompt, matched_rule_id = routed_df.select(
        "answered_rule_id", "matched_rule_id"
    ).first()
    assert prompt.index("R1") < prompt.index("R2") < prompt.index("the story")
    assert (
        "R3" not in prompt
        and "secret_label" not in prompt
        and matched_rule_id == "NONE"
    )


def test_triage_can_route_by_model(stocked):
    router = partial(
        route_with_model, model=lambda prompt: '```{"rule_id": "RB-003"}```'
    )
    outcomes_df = run_triage(stocked, 5, router).outcomes()
    assert to_multiset(outcomes_df.select("matched_rule_id", "status")) == to_multiset(
        [("RB-003", "triaged")] * 5
    )


def test_answer_chats_applies_column_masks_per_caller(spark, warehouse):
    def echo_model(prompt):
        if RESULT_HEADING not in prompt:
            return json.dumps(
                {"tool_calls": [{"tool": "get_account_risk", "argument": "A"}]}
            )
        rationale = "{customer_name} {risk_score}".format(
            **json.loads(prompt.rpartition(RESULT_HEADING)[2])["rows"][0]
        )
        return json.dumps({"recommended_play": "manual_review", "rationale": rationale})

    seed_rows = {
        "incidents": {"incident_id": "INC-1"},
        "accounts": {"account_id": "A", "customer_name": "Vel"},
        "account_risk_scores": {"account_id": "A", "risk_score": 91},
    }
    for table_name, row in seed_rows.items():
        warehouse.replace(table_name, table(spark, table_name, row))
    messages = ("Please look at INC-1.", "INC-1", "And INC-3?", "INC-1 from nobody")
    chats_df = table(
        spark,
        "conversations",
        *((conv_id, 0, "user", text) for conv_id, text in enumerate(messages)),
    )
    callers_df = make_df(
        spark, "conv_id bigint, caller string", [(0, "ana"), (1, "cy"), (2, "ana")]
    )
    answers_df = answer_chats(
        warehouse, chats_df, callers_df, Policy("soc", "ana"), Agent(echo_model)
    )
    assert index_by_key(answers_df, "conv_id", "outcome", "turns", "rationale") == {
        0: ("decided", 2, "Vel 91"),
        1: ("decided", 2, "***REDACTED*** None"),
        2: ("not_found", 0, None),
        3: ("decided", 2, "***REDACTED*** None"),
    }
    payloads = {
        conv_id: json.loads(reply)
        for conv_id, reply in index_by_key(answers_df, "conv_id", "reply").items()
    }
    assert payloads[2] == {"error": "not_found", "incident_ref": "INC-3"}
    assert (
        "Vel"
        not in index_by_key(warehouse["tool_outputs"], "call_id", "output")[
            payloads[1]["evidence_calls"][0]["call_id"]
        ]
    )
    assert (
        "triage_recommendations" not in warehouse
        and len(warehouse.versions("incidents")) == 1
    )


def test_agent_chains_tool_calls_and_stops_at_max_turns(spark, warehouse):
    def model(prompt):
        def make_tool_calls(*pairs):
            return json.dumps(
                {
                    "tool_calls": [
                        {"tool": tool, "argument": argument} for tool, argument in pairs
                    ]
                }
            )

        tool_results = [
            json.loads(line[len("TOOL RESULT: ") :])
            for line in prompt.splitlines()
            if line.startswith("TOOL RESULT")
        ]
        if '"restless"' in prompt:
            return make_tool_calls(("enrich_indicator", "again"))
        if '"confused"' in prompt:
            return '{"recommended_play": "panic"}'
        if not tool_results:
            return make_tool_calls(("enrich_indicator", "first"), ("whois", "first"))
        if len(tool_results) == 2:
            return make_tool_calls(
                ("enrich_indicator", tool_results[0]["rows"][0]["family"])
            )
        return json.dumps(
            {
                "recommended_play": "manual_review",
                "rationale": tool_results[1]["rows"][0]["error"],
            }
        )

    verdict = {"indicator_id": "I", "indicator_value": "first", "family": "second"}
    warehouse.replace("indicator_intel", table(spark, "indicator_intel", verdict))
    incidents_df = table(
        spark,
        "incidents",
        *({"incident_id": key} for key in ("thorough", "restless", "confused")),
    )
    assert index_by_key(
        investigate_and_recommend(warehouse, incidents_df, Agent(model, max_turns=4)),
        "incident_id",
        "outcome",
        "turns",
    ) == {
        "thorough": ("decided", 3),
        "restless": ("out_of_turns", 4),
        "confused": ("no_valid_play", 1),
    }
    (recommendation,) = warehouse["triage_recommendations"].collect()
    assert (recommendation.recommended_by, recommendation.matched_rule_id) == (
        "triage-agent",
        None,
    )
    assert recommendation.rationale == "there is no such tool"
    evidence_calls = [
        (call.tool, call.argument, call.row_count)
        for call in recommendation.evidence_calls
    ]
    assert evidence_calls == [
        ("enrich_indicator", "first", 1),
        ("enrich_indicator", "second", 1),
    ]
    outputs = index_by_key(warehouse["tool_outputs"], "call_id", "output")
    assert [
        json.loads(outputs[call.call_id])["query_status"]
        for call in recommendation.evidence_calls
    ] == ["ok", "no_results"]


def test_agent_can_read_last_page_of_tool_results(spark, warehouse):
    def paginating_model(prompt):
        call = {"tool": "blast_radius", "argument": "hot"}
        if RESULT_HEADING not in prompt:
            return json.dumps({"tool_calls": [call]})
        result = json.loads(prompt.rpartition(RESULT_HEADING)[2])
        if result["call"]["page"] < result["pages"]:
            return json.dumps({"tool_calls": [{**call, "page": result["pages"]}]})
        return json.dumps(
            {
                "recommended_play": "manual_review",
                "rationale": result["rows"][-1]["account_id"],
            }
        )

    incidents = [
        {"incident_id": str(n), "indicator_value": "hot", "account_id": f"A{n:03}"}
        for n in range(1, 151)
    ]
    for table_name, rows in {
        "incidents": incidents,
        "accounts": [],
        "account_risk_scores": [],
    }.items():
        warehouse.replace(table_name, table(spark, table_name, *rows))
    report = investigate(
        warehouse, table(spark, "incidents", incidents[0]), Agent(paginating_model)
    ).first()
    assert (
        report.rationale,
        report.evidence_rows,
        warehouse["tool_outputs"].count(),
    ) == ("A150", 150, 150)
