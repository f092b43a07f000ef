import json
import random
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support import (
    LARGE_DATA_CONF,
    Stopped,
    at,
    to_multiset,
    index_by_key,
    final_plan,
    settings,
    max_shuffle_rows,
    stopping_at,
    table,
)
from watchfloor import GUEST
from watchfloor.cases.evidence import (
    explode_output_cells,
    explode_evidence_cells,
    get_referenced_outputs,
)
from watchfloor.cases.files import with_evidence_summary
from watchfloor.governance.masks import REDACTED
from watchfloor.governance.redaction import publish_redacted
from watchfloor.operators.mentions import BYTES_PER_PASS
from watchfloor.runbook.mining import scenario_plan
from watchfloor.runbook.review import NoApprovedRules
from watchfloor.streaming.incidents import start_triage
from watchfloor.streaming.landing import LandingConfig
from watchfloor.tools.dossier import build_dossiers
from watchfloor.tools.registry import TOOLS
from watchfloor.tools.sql_functions import TOOL_TABLES, register_tools
from watchfloor.tools.usage import tool_usage
from watchfloor.triage import matching, queries
from watchfloor.triage.job import recover_stopped_run, run_triage
from watchfloor.triage.loop import loop_state, reset_loop, run_closed_loop
from watchfloor.triage.scoring import audit_recommendations
from watchfloor.vocabulary import SCENARIOS

# Incidents I00 to I24 share an indicator and match the only rule; I25 matches no rule.
MATCHED = 25


@pytest.fixture
def queue(spark, warehouse):
    incidents = [
        {
            "incident_id": f"I{n:02}",
            "created_at": at(1, n // 2),
            "narrative": "Saw MFA fatigue" if n < MATCHED else None,
            "indicator_value": "hot.example",
            "account_id": f"A{n:02}",
            "status": "new",
        }
        for n in range(MATCHED + 1)
    ]
    rule = {
        "rule_id": "R",
        "symptom_pattern": "mfa_fatigue",
        "action_plan": scenario_plan(SCENARIOS[0]),
    }
    rows_by_table = {
        "incidents": incidents,
        "runbook_rules": [{**rule, "status": "approved"}],
        "accounts": [{"account_id": "A00", "customer_name": "Made Up"}],
        "account_risk_scores": [
            {
                "score_id": "S",
                "account_id": "A00",
                "risk_score": 95,
                "risk_band": "critical",
            }
        ],
    }
    for table_name, rows in (dict.fromkeys(TOOL_TABLES, ()) | rows_by_table).items():
        warehouse.replace(table_name, table(spark, table_name, *rows).coalesce(1))
    return warehouse


def collect_evidence(warehouse, incident_id):
    """Return all output rows referenced by an incident's recommendations, grouped by tool."""
    recommendations_df = warehouse["triage_recommendations"].where(
        f"incident_id = '{incident_id}'"
    )
    outputs_by_tool = {}
    for row in (
        get_referenced_outputs(recommendations_df, warehouse["tool_outputs"])
        .orderBy("row_no")
        .collect()
    ):
        outputs_by_tool.setdefault(row.tool, []).extend(
            [json.loads(row.output)] if row.output else []
        )
    return outputs_by_tool


def assert_all_triaged_once(warehouse):
    recommendations_df = warehouse["triage_recommendations"]
    assert index_by_key(recommendations_df, "incident_id", "recommended_play") == {
        f"I{n:02}": SCENARIOS[0].play for n in range(MATCHED)
    }
    assert (
        len(
            index_by_key(
                recommendations_df.where("recommended_at IS NOT NULL"),
                "recommendation_id",
                "incident_id",
            )
        )
        == MATCHED
    )
    assert to_multiset(warehouse["incidents"].select("status")) == {
        ("triaged",): MATCHED,
        ("uncovered",): 1,
    }
    assert len(collect_evidence(warehouse, "I00")["blast_radius"]) == MATCHED + 1


def every_subset_of_seven_tokens(chance):
    tokens = [f"<{letter}>" for letter in "abcdefg"]
    rules = {
        f"R{n}": (
            chance.sample(tokens, chance.randrange(5)),
            chance.choice([None, 0, 5]),
        )
        for n in range(14)
    }
    return rules, [
        "".join(token for bit, token in enumerate(tokens) if bitmask >> bit & 1)
        for bitmask in range(2**7)
    ]


def thousands_of_overlapping_tokens(chance):
    """Build rules and narratives from 5,461 tokens: "z" and every string of one to six letters over a four-letter alphabet.

    Some tokens appear in so many rules that the exact token weights exceed 64 bits.
    """
    tokens = [
        "z",
        *(
            "".join(letters)
            for size in range(1, 7)
            for letters in product("abcé", repeat=size)
        ),
    ]
    chance.shuffle(tokens)
    rules = {
        f"R{n}": ({*tokens[n::400], *tokens[n:90]}, chance.choice([None, 0, 5]))
        for n in range(400)
    }
    return rules, [
        "",
        *tokens[:40],
        *("".join(chance.choices("abcé", k=7 + size)) for size in range(150)),
    ]


@pytest.mark.parametrize(
    ("runbook", "pass_bytes"),
    [
        (every_subset_of_seven_tokens, BYTES_PER_PASS),
        (thousands_of_overlapping_tokens, BYTES_PER_PASS),
        (every_subset_of_seven_tokens, 200),
    ],
)
def test_matching_agrees_with_exact_fraction_reference(spark, runbook, pass_bytes):
    rules, narratives = runbook(random.Random(5))
    rule_count_by_token = Counter(
        token for tokens, _ in rules.values() for token in tokens
    )

    def get_expected_match(narrative):
        def sort_key(rule_id):
            tokens, evidence_count = rules[rule_id]
            weights = [
                Fraction(1, rule_count_by_token[token])
                for token in tokens
                if token in narrative
            ]
            return (
                -sum(weights),
                evidence_count is None,
                -(evidence_count or 0),
                rule_id,
            )

        negated_score, *_, rule_id = min(map(sort_key, rules))
        matched_tokens = sorted(
            token for token in rules[rule_id][0] if token in narrative
        )
        return (
            narrative,
            rule_id if negated_score else "NONE",
            float(-negated_score),
            matched_tokens,
        )

    rule_rows = [
        {
            "rule_id": rule_id,
            "symptom_pattern": ", ".join(tokens),
            "evidence_count": evidence_count,
            "status": "approved",
        }
        for rule_id, (tokens, evidence_count) in rules.items()
    ]
    unapproved_rule = {
        "rule_id": "A",
        "symptom_pattern": ",".join(rule_count_by_token),
        "status": "proposed",
    }
    incidents_df = table(
        spark,
        "incidents",
        *({"incident_id": text, "narrative": text.upper()} for text in narratives),
    )
    matched_df = matching.match_incidents(
        incidents_df,
        table(spark, "runbook_rules", *rule_rows, unapproved_rule),
        pass_bytes,
    )
    actual_df = matched_df.select(
        "incident_id", "matched_rule_id", "score", "matched_tokens"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        map(get_expected_match, narratives)
    )
    assert re.findall("ArrowEvalPython|Exchange|Generate", final_plan(actual_df)) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "limits", [(), ("FILTERED_CALLS", "BROADCAST_BYTES")], ids=["filtered", "shuffled"]
)
def test_triage_is_idempotent_and_persists_all_evidence(queue, monkeypatch, limits):
    for limit in limits:
        monkeypatch.setattr(f"watchfloor.triage.evidence.{limit}", 0)
    result = run_triage(queue)
    summary = result.summary()
    assert index_by_key(
        result.evidence().where("argument = 'A01'"), "incident_id", "row_count"
    ) == {"I01": 0}
    assert (summary.triaged, summary.uncovered, len(summary.samples)) == (MATCHED, 1, 5)
    assert run_triage(queue).outcomes().isEmpty()
    assert_all_triaged_once(queue)
    audit = index_by_key(
        queue["match_audit"], "incident_id", "narrative", "matched_rule_id"
    )
    assert (len(audit), audit["I00"], audit["I25"]) == (
        26,
        ("Saw MFA fatigue", "R"),
        (None, "NONE"),
    )

    evidence = collect_evidence(queue, "I00")
    expected_risk = {
        "account_id": "A00",
        "customer_name": "Made Up",
        "risk_score": 95,
        "risk_band": "critical",
    }
    assert {tuple(sample.tools) for sample in summary.samples} == {
        ("get_account_risk", "blast_radius")
    }
    assert evidence["get_account_risk"] == [
        {**expected_risk, "segment": None, "top_signal": None}
    ]
    assert collect_evidence(queue, "I01")["get_account_risk"] == []

    assert [row["account_id"] for row in evidence["blast_radius"]] == [
        f"A{n:02}" for n in range(26)
    ]
    assert queue["tool_outputs"].count() == 26 + 1
    assert (
        audit_recommendations(queue["triage_recommendations"], queue["runbook_rules"])
        .where("NOT passed")
        .isEmpty()
    )


def test_batches_process_oldest_incidents_first_and_apply_caller_masks(queue):
    for start in (0, 3):
        outcomes_df = run_triage(queue.as_caller(GUEST), limit=3).outcomes()
        assert sorted(row.incident_id for row in outcomes_df.collect()) == [
            f"I{n:02}" for n in range(start, start + 3)
        ]
        assert queue["incidents"].where("status <> 'new'").count() == start + 3
    assert to_multiset(
        queue["triage_recommendations"].select("recommended_by")
    ) == to_multiset([("guest",)] * 6)
    (risk,) = collect_evidence(queue, "I00")["get_account_risk"]
    assert (risk["customer_name"], risk["risk_score"], risk["risk_band"]) == (
        REDACTED,
        None,
        "critical",
    )


@pytest.mark.parametrize(
    "stop",
    [
        ("append", "tool_outputs"),
        ("append", "triage_recommendations"),
        ("update", "incidents"),
    ],
)
def test_triage_recovers_from_crash_between_writes(queue, stop):
    with stopping_at(*stop), pytest.raises(Stopped):
        run_triage(queue)
    rows_before_restart = to_multiset(queue["triage_recommendations"])
    run_triage(queue)
    assert_all_triaged_once(queue)
    assert rows_before_restart <= to_multiset(queue["triage_recommendations"])
    assert (queue["match_audit"].count(), queue["tool_outputs"].count()) == (26, 26 + 1)


def stream(warehouse, base_dir, df=None):
    if df is not None:
        df.write.mode("append").parquet(f"{base_dir}/landing")
    start_triage(warehouse, LandingConfig(f"{base_dir}/landing"))[0].awaitTermination()


@pytest.mark.parametrize(
    "stop", [("append", "triage_recommendations"), ("update", "incidents")]
)
def test_stream_completes_interrupted_batch_run(queue, tmp_path, stop):
    with stopping_at(*stop), pytest.raises(Stopped):
        run_triage(queue, limit=10)
    stream(queue, tmp_path, queue["incidents"])
    assert_all_triaged_once(queue)


def test_batch_recovery_before_stream_restart_creates_no_duplicates(queue, tmp_path):
    with stopping_at("append", "triage_recommendations"), pytest.raises(
        StreamingQueryException
    ):
        stream(queue, tmp_path, queue["incidents"])
    recover_stopped_run(queue)
    stream(queue, tmp_path)
    assert_all_triaged_once(queue)


def test_reset_discards_interrupted_run_and_stream_reprocesses_all_incidents(
    queue, tmp_path
):
    rules_df = queue["runbook_rules"]
    run_triage(queue, limit=10)
    with stopping_at("update", "incidents"), pytest.raises(Stopped):
        run_triage(queue)
    reset_loop(queue)
    queue.replace("runbook_rules", rules_df)
    stream(queue, tmp_path, queue["incidents"])
    assert_all_triaged_once(queue)


def test_stream_inserts_incidents_found_only_in_landing_files(spark, queue, tmp_path):
    incoming_rows = {"incident_id": "X", "narrative": "mfa fatigue", "status": "new"}, {
        "incident_id": "Y",
        "status": "old",
    }
    for _ in range(2):
        stream(
            queue, tmp_path, table(spark, "incidents", *incoming_rows, *incoming_rows)
        )
    stored_df = queue["incidents"].where("incident_id >= 'X'")
    assert index_by_key(stored_df, "incident_id", "status") == {
        "X": "triaged",
        "Y": "old",
    }
    assert index_by_key(
        queue["triage_recommendations"], "incident_id", "matched_rule_id"
    ) == {"X": "R"}


def test_evidence_readers_do_not_truncate_large_blast_radius(spark, queue):
    account_ids = [
        *(f"A{n:02}" for n in range(26)),
        *(f"B{n}" for n in range(100, 224)),
    ]
    extra_incidents = (
        {"incident_id": key, "indicator_value": "hot.example", "account_id": key}
        for key in account_ids[26:]
    )
    queue.append("incidents", table(spark, "incidents", *extra_incidents))
    run_triage(queue)
    recommendations_df = queue["triage_recommendations"].where("incident_id = 'I01'")

    assert with_evidence_summary(recommendations_df).select(
        "evidence_tools", "evidence_rows"
    ).collect() == [(["blast_radius", "get_account_risk"], 150)]
    cells_df = explode_evidence_cells(recommendations_df, queue)
    assert index_by_key(
        cells_df.where("field = 'account_id'"), "row_no", "value"
    ) == dict(enumerate(account_ids))
    assert to_multiset(cells_df.select("tool")) == {
        ("blast_radius",): 150 * 5,
        ("get_account_risk",): 1,
    }
    assert explode_output_cells(queue["tool_outputs"]).count() == 150 * 5 + 6
    assert index_by_key(
        tool_usage(recommendations_df), "tool", "uses", "empty_uses", "max_rows"
    )["blast_radius"] == (1, 0, 150)

    redacted_df = publish_redacted(queue)
    guest_warehouse = queue.as_caller(GUEST)
    assert index_by_key(
        redacted_df, "incident_id", "readable", "texts_masked", "scores_masked"
    )["I00"] == (True, 1, 1)
    for outputs_df in (queue["redacted_tool_outputs"], guest_warehouse["tool_outputs"]):
        rows = (
            get_referenced_outputs(redacted_df, outputs_df)
            .where("output IS NOT NULL")
            .orderBy("tool", "row_no")
            .collect()
        )
        *blast_radius_rows, risk = (json.loads(row.output) for row in rows)
        assert [
            row["account_id"] for row in blast_radius_rows
        ] == account_ids and outputs_df.count() == 151
        assert (risk["customer_name"], risk["risk_score"], risk["risk_band"]) == (
            REDACTED,
            None,
            "critical",
        )


def test_small_batch_does_not_shuffle_unrelated_rows(spark, queue):
    def append_filler_rows(table_name, *exprs):
        filler_df = spark.range(20_000).selectExpr(*exprs)
        queue.append(
            table_name,
            table(spark, table_name).unionByName(filler_df, allowMissingColumns=True),
        )

    for table_name in ("accounts", "account_risk_scores", "account_actions"):
        append_filler_rows(table_name, "string(id) AS account_id")
    value_expr = "if(id = 0, 'hot.example', string(id)) AS indicator_value"
    append_filler_rows(
        "indicators",
        "string(id) AS indicator_id",
        value_expr,
        "string(id DIV 20) AS campaign_id",
    )
    append_filler_rows("indicator_intel", "string(id) AS indicator_id", value_expr)
    append_filler_rows("campaigns", "string(id) AS campaign_id")
    plan = scenario_plan(replace(SCENARIOS[0], tools=tuple(TOOLS)))
    queue.replace(
        "runbook_rules", queue["runbook_rules"].withColumn("action_plan", lit(plan))
    )
    register_tools(spark, queue)
    with settings(spark, LARGE_DATA_CONF):
        assert max_shuffle_rows(spark, lambda: run_triage(queue, limit=40)) < 200
        assert (
            max_shuffle_rows(
                spark, lambda: build_dossiers(queue, "hot.example").collect()
            )
            < 200
        )
        assert (
            max_shuffle_rows(
                spark, spark.sql("SELECT * FROM blast_radius('hot.example')").collect
            )
            < 200
        )


@pytest.mark.parametrize("job", [run_triage, recover_stopped_run])
def test_job_writes_nothing_without_an_approved_rule(queue, job):
    queue.clear("runbook_rules")
    with pytest.raises(NoApprovedRules):
        job(queue)
    assert "match_audit" not in queue and len(queue.versions("incidents")) == 1


def test_reset_is_idempotent_and_preserves_non_status_columns(stocked):
    original_rows = to_multiset(stocked["incidents"].drop("status"))
    reset_loop(stocked)
    state = index_by_key(loop_state(stocked), "item", "row_count")
    assert {item: count for item, count in state.items() if count} == {
        "incidents_new": original_rows.total()
    }
    reset_loop(stocked)
    assert index_by_key(loop_state(stocked), "item", "row_count") == state
    assert to_multiset(stocked["incidents"].drop("status")) == original_rows


def test_closed_loop_passes_quality_gate_and_persists_scored_results(stocked):
    result = run_closed_loop(stocked)
    assert result.passed and result.pct >= 80
    triaged_count = sum(row.triaged for row in result.by_label.collect())
    assert stocked["triage_recommendations"].count() == triaged_count
    assert stocked["incidents"].where("status = 'triaged'").count() == triaged_count


def test_evidence_cells_by_call_includes_each_row_once_per_distinct_call(
    spark, tiny_tables
):
    calls_df = (
        queries.triage_evidence(spark, tiny_tables)
        .where("row_count > 0")
        .select("tool", "argument", "row_count")
    )
    expected = [
        (tool, argument, row_no, field)
        for tool, argument, row_count in calls_df.distinct().collect()
        for row_no in range(row_count)
        for field in TOOLS[tool].outputs
    ]
    cells_df = queries.evidence_cells_by_call(spark, tiny_tables).where("item_no = 0")
    assert to_multiset(
        cells_df.select("tool", "argument", "row_no", "field")
    ) == to_multiset(expected)
