"""Tests for cached model replies, using fake models that can log their calls to a file."""

import json
from collections import Counter
from functools import partial

import pytest

from tests.support import (
    Stopped,
    to_multiset,
    index_by_key,
    make_df,
    stopping_at,
    table,
)
from watchfloor import GUEST
from watchfloor.governance.masks import REDACTED
from watchfloor.models.agent import RESULT_HEADING, Agent, investigate
from watchfloor.models.extraction import HAS_FEATURES, extract_with_model
from watchfloor.models.ledger import ReplyLedger
from watchfloor.models.prompting import ConcurrencyConfig
from watchfloor.models.routing import HAS_RULE_ID, route_with_model
from watchfloor.models.synthesis import draft_with_ledger
from watchfloor.runbook.job import NoSoundRules, build_runbook
from watchfloor.runbook.mining import action_plan
from watchfloor.triage.job import run_triage


@pytest.fixture
def calls(tmp_path):
    log_path = tmp_path / "calls"
    log_path.touch()
    return log_path


def flaky_model(log_path):
    """Return a fake model that fails once per exclamation mark in the prompt, then returns the uppercased prompt."""

    def model(prompt, attempt=99):
        with open(log_path, "a") as file:
            file.write(f"{prompt}\n")
        if attempt <= prompt.count("!"):
            raise TimeoutError(f"attempt {attempt}")
        return {} if prompt.endswith("object") else prompt.upper()

    return model


def pop_logged_calls(log_path):
    call_counts = Counter(log_path.read_text().splitlines())
    log_path.write_text("")
    return call_counts


def make_prompts_df(spark, texts):
    return make_df(spark, "id int, text string", enumerate(texts))


def get_run_stats(warehouse):
    return index_by_key(
        warehouse["model_runs"], "run", "answered", "reused", "unanswered"
    )


@pytest.mark.parametrize(
    "pace", [ConcurrencyConfig(), ConcurrencyConfig(tasks=2, concurrency=3)]
)
def test_deduplicates_prompts_and_retries_only_unanswered_on_restart(
    spark, warehouse, calls, pace
):
    df = make_prompts_df(
        spark, ["a", "a", "A", None, "", "b!", "c!!!", "d!!!!!", "object"]
    ).selectExpr("*", "0 AS reply")

    def run():
        ledger = ReplyLedger(
            warehouse, "flaky", max_attempts=2, pause=0, tell_attempt=True
        )
        return index_by_key(
            ledger.ask(df, "say ", "text", flaky_model(calls), pace),
            "id",
            "reply",
            "attempts",
            "error",
        )

    assert run()[6] == (None, 2, "TimeoutError: attempt 2")
    successful = ("say a", "say A", "say ")
    failing = ("say c!!!", "say d!!!!!", "say object")
    assert pop_logged_calls(calls) == dict.fromkeys(successful, 1) | dict.fromkeys(
        ("say b!", *failing), 2
    )
    assert run() == {
        **dict.fromkeys([0, 1, 2], ("SAY A", 1, None)),
        **dict.fromkeys([3, 4], ("SAY ", 1, None)),
        5: ("SAY B!", 2, None),
        6: ("SAY C!!!", 4, None),
        7: (None, 4, "TimeoutError: attempt 4"),
        8: (None, 4, "the reply is dict and not text"),
    }
    assert pop_logged_calls(calls) == dict.fromkeys(failing, 2)
    assert (
        get_run_stats(warehouse) == {1: (4, 0, 3), 2: (1, 4, 2)}
        and warehouse["model_replies"].count() == 7
    )


def test_changing_prompt_or_model_causes_cache_miss(spark, warehouse, calls):
    for name, instructions, expected_calls in [
        ("one", "x", 1),
        ("one", "x", 0),
        ("one", "y", 1),
        ("two", "x", 1),
    ]:
        ReplyLedger(warehouse, name).ask(
            make_prompts_df(spark, ["a"]), instructions, "text", flaky_model(calls)
        )
        assert pop_logged_calls(calls).total() == expected_calls


def test_reuses_saved_replies_after_crash(spark, warehouse, calls):
    ledger = ReplyLedger(warehouse, "flaky", prompts_per_save=20)
    df = make_prompts_df(spark, map(str, range(60)))
    with stopping_at("upsert", "model_replies", after=2), pytest.raises(Stopped):
        ledger.ask(df, "", "text", flaky_model(calls))
    assert 20 < warehouse["model_replies"].count() < 60
    assert index_by_key(
        ledger.ask(df, "", "text", flaky_model(calls)), "id", "reply"
    ) == {n: str(n) for n in range(60)}
    assert pop_logged_calls(calls) == Counter(map(str, range(60)))


def test_empty_input_makes_no_model_calls(spark, warehouse, calls):
    assert (
        ReplyLedger(warehouse, "flaky")
        .ask(make_prompts_df(spark, []), "", "text", flaky_model(calls))
        .isEmpty()
    )
    assert get_run_stats(warehouse) == {1: (0, 0, 0)}


def test_incident_with_failed_model_call_stays_new_until_next_triage(spark, warehouse):
    def routing_model(prompt, attempt):
        if prompt.endswith("hard") and attempt == 1:
            raise ConnectionError
        return json.dumps({"rule_id": "NONE" if prompt.endswith("odd") else "R"})

    incidents = (
        {"incident_id": text, "narrative": text, "status": "new"}
        for text in ("easy", "hard", "odd")
    )
    warehouse.replace("incidents", table(spark, "incidents", *incidents))
    warehouse.replace(
        "runbook_rules",
        table(spark, "runbook_rules", {"rule_id": "R", "status": "approved"}),
    )
    ledger = ReplyLedger(warehouse, "router", max_attempts=1, tell_attempt=True)
    for status in ("new", "triaged"):
        run_triage(
            warehouse,
            router=partial(route_with_model, model=routing_model, ask=ledger.answered),
        )
        expected = [("easy", "triaged"), ("hard", status), ("odd", "uncovered")]
        assert to_multiset(
            warehouse["incidents"].select("incident_id", "status")
        ) == to_multiset(expected)


def test_agent_resumes_after_model_failure_and_hides_privileged_replies_from_guests(
    spark, warehouse, calls
):
    def agent_model(prompt, attempt):
        incident_id = "hard" if '"hard"' in prompt else "easy"
        tool_result = prompt.partition(RESULT_HEADING)[2]
        with open(calls, "a") as file:
            file.write(f"{incident_id} {'decides' if tool_result else 'looks'}\n")
        if not tool_result:
            return json.dumps(
                {"tool_calls": [{"tool": "get_account_risk", "argument": "A"}]}
            )
        if incident_id == "hard" and attempt == 1:
            raise TimeoutError(tool_result)
        customer_name = json.loads(tool_result)["rows"][0]["customer_name"]
        return json.dumps(
            {"recommended_play": "manual_review", "rationale": customer_name}
        )

    def run(caller_warehouse):
        agent = Agent(
            agent_model,
            ask=ReplyLedger(
                caller_warehouse, "agent", max_attempts=1, tell_attempt=True
            ).ask,
        )
        incidents_df = table(
            spark, "incidents", {"incident_id": "easy"}, {"incident_id": "hard"}
        )
        return index_by_key(
            investigate(caller_warehouse, incidents_df, agent),
            "incident_id",
            "outcome",
            "rationale",
        )

    warehouse.replace(
        "accounts",
        table(spark, "accounts", {"account_id": "A", "customer_name": "Made Up"}),
    )
    warehouse.replace(
        "account_risk_scores", table(spark, "account_risk_scores", {"account_id": "A"})
    )
    assert run(warehouse) == {
        "easy": ("decided", "Made Up"),
        "hard": ("unanswered", ""),
    }
    assert pop_logged_calls(calls).total() == 4
    assert run(warehouse) == dict.fromkeys(["easy", "hard"], ("decided", "Made Up"))
    assert pop_logged_calls(calls) == {"hard decides": 1}

    guest = warehouse.as_caller(GUEST)
    assert run(guest)["easy"] == ("decided", REDACTED)
    assert set(to_multiset(guest["model_replies"].select("reply", "error"))) == {
        (REDACTED, None),
        (None, REDACTED),
    }


def test_incident_with_malformed_reply_stays_new_and_is_retried(spark, warehouse):
    def routing_model(prompt, attempt):
        return (
            '{"rule_id": "R'
            if prompt.endswith("garbled") and attempt == 1
            else '{"rule_id": "R"}'
        )

    incidents = (
        {"incident_id": text, "narrative": text, "status": "new"}
        for text in ("clear", "garbled")
    )
    warehouse.replace("incidents", table(spark, "incidents", *incidents))
    warehouse.replace(
        "runbook_rules",
        table(spark, "runbook_rules", {"rule_id": "R", "status": "approved"}),
    )
    ledger = ReplyLedger(warehouse, "router", tell_attempt=True).expecting(HAS_RULE_ID)
    for status in ("new", "triaged"):
        run_triage(
            warehouse,
            router=partial(route_with_model, model=routing_model, ask=ledger.answered),
        )
        assert index_by_key(warehouse["incidents"], "incident_id", "status") == {
            "clear": "triaged",
            "garbled": status,
        }
    assert get_run_stats(warehouse) == {1: (1, 0, 1), 2: (1, 0, 0)}


def test_retries_only_cached_replies_that_fail_validation(spark, warehouse):
    def model(prompt, attempt):
        return (
            "Sorry?"
            if "vague" in prompt and attempt == 1
            else json.dumps({"outcome": f"read {attempt}"})
        )

    def extract_outcomes(ledger):
        return index_by_key(
            extract_with_model(df, model, ask=ledger.ask), "investigation_id", "outcome"
        )

    df = table(
        spark,
        "investigations",
        *({"investigation_id": text, "summary": text} for text in ("plain", "vague")),
    )
    lenient_ledger = ReplyLedger(warehouse, "reader", tell_attempt=True)
    assert (
        extract_outcomes(lenient_ledger)
        == extract_outcomes(lenient_ledger)
        == {"plain": "read 1", "vague": None}
    )
    assert extract_outcomes(lenient_ledger.expecting(HAS_FEATURES)) == {
        "plain": "read 1",
        "vague": "read 2",
    }
    assert get_run_stats(warehouse)[3] == (1, 1, 0)


def test_reuses_cached_draft_only_if_it_has_a_valid_rule(spark, warehouse):
    def model(prompt, attempt):
        plan = json.loads(action_plan([], "shrug" if attempt == 1 else "manual_review"))
        return json.dumps(
            {"rules": [{"name": f"draft {attempt}", "action_plan": plan}]}
        )

    warehouse.replace(
        "investigations", table(spark, "investigations", {"summary": "mfa fatigue"})
    )
    draft_fn = partial(
        draft_with_ledger,
        model=model,
        ledger=ReplyLedger(warehouse, "drafter", tell_attempt=True),
    )
    with pytest.raises(NoSoundRules):
        build_runbook(warehouse, draft=draft_fn)
    assert warehouse["dropped_rules"].first().name == "draft 1"
    assert [
        build_runbook(warehouse, draft=draft_fn).first().name for _ in range(2)
    ] == ["draft 2"] * 2
