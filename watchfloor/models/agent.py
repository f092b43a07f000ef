"""Investigate incidents with a tool-calling LLM agent that selects tools and recommends a play.

Investigations are batched by turn. Each turn prompts the model for all open incidents in parallel, then runs
each tool once for all calls made in that turn. The number of Spark jobs scales with the number of turns,
not the number of incidents.
"""

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.cases.evidence import with_output_row_numbers, rows_in
from watchfloor.functions.sql import with_columns_evaluated_once, sql_string_list
from watchfloor.governance.memberships import get_privileged_users
from watchfloor.governance.policy import GUEST, Policy
from watchfloor.models.prompting import ModelInvoker, Model, ConcurrencyConfig, ask
from watchfloor.models.replies import (
    reply_json_expr,
    resolve_requested_incidents,
    with_decision,
)
from watchfloor.operators.joins import lookup_join, narrow, filter_by_keys
from watchfloor.session import stage
from watchfloor.sources.warehouse import Warehouse, new_batch_name
from watchfloor.tools.registry import TOOLS, tool_specs
from watchfloor.triage.evidence import call_id, gather_evidence, with_row_counts
from watchfloor.triage.job import as_recommendations
from watchfloor.vocabulary import AGENT_NAME, PLAYS

# Maximum number of model replies before an undecided investigation is abandoned.
MAX_TURNS = 6

# Page size for tool results. The model can request any page, including several in one turn.
PAGE_ROWS = 50

INCIDENT_HEADING = "INCIDENT: "
RESULT_HEADING = "TOOL RESULT: "

INSTRUCTIONS = "\n".join(
    [
        "Investigate the security incident below and recommend how to contain it.",
        f"You have these tools: {json.dumps(tool_specs())}",
        'To use them, answer with {"tool_calls": [{"tool": "<name>", "argument": "<value>"}, ...]}.',
        'A result says how many pages of rows it has. To read another, repeat the call with "page": <number>.',
        'When you know enough, answer with {"recommended_play": "<play>", "rationale": "<why>"}.',
        f"The plays are {', '.join(PLAYS)}.",
        "",
    ]
)

_INCIDENT_COLUMNS = (
    "incident_id",
    "account_id",
    "indicator_value",
    "indicator_type",
    "narrative",
)
_TOOL_CALLS_SCHEMA = "array<struct<tool string, argument string, page bigint>>"
_FINDINGS_SCHEMA = "array<struct<call struct<tool string, argument string, call_id string, row_count bigint>, shown string>>"
_UNKNOWN_TOOL_ERROR = json.dumps({"error": "there is no such tool"})


@dataclass(frozen=True)
class Agent:
    """A model and its investigation settings.

    With a ledger's ``ask``, a failed call ends only the affected investigation, as 'unanswered'. The next run replays
    the cached turns, provided the tools return the same rows, and resumes calling the model from that point.
    """

    model: Model
    pace: ConcurrencyConfig = ConcurrencyConfig()
    max_turns: int = MAX_TURNS
    page_rows: int = PAGE_ROWS
    ask: ModelInvoker = ask


def investigate(warehouse: Warehouse, incidents: DataFrame, agent: Agent) -> DataFrame:
    """Investigate ``incidents`` with the caller's column masks applied. Only tool outputs are persisted.

    Returns one row per incident with the ``outcome`` ('decided', 'no_valid_play', 'out_of_turns' or 'unanswered'), the
    ``turns`` taken, ``tools_called``, ``evidence_rows``, ``recommended_play``, ``rationale`` and ``evidence_calls``.
    The evidence includes every row the calls returned, regardless of which pages the model read.
    """
    run_id = new_batch_name()
    open_cases = incidents.selectExpr(
        *_INCIDENT_COLUMNS, f"CAST(array() AS {_FINDINGS_SCHEMA}) AS findings"
    )
    closed_cases, tool_outputs = [], []
    for turn in range(1, agent.max_turns + 1):
        turn_results = stage(
            _run_turn(open_cases, agent).selectExpr("*", f"{turn} AS turns")
        )
        pending_cases = turn_results.where("size(calls) > 0")
        if turn == agent.max_turns or pending_cases.isEmpty():
            closed_cases.append(turn_results)
            break
        closed_cases.append(turn_results.where("size(calls) = 0"))
        tool_calls = new_calls = _build_tool_requests(pending_cases, run_id)
        for prior_output in tool_outputs:
            new_calls = lookup_join(
                new_calls,
                prior_output.where("row_no = 1").select("call_id"),
                ["call_id"],
                "left_anti",
            )
        tool_outputs.append(
            with_output_row_numbers(
                gather_evidence(warehouse, new_calls, run_id, f"{run_id}-{turn}")
            )
        )
        new_findings = _build_tool_findings(
            tool_calls, reduce(DataFrame.union, tool_outputs), agent.page_rows
        )
        open_cases = pending_cases.join(new_findings, "incident_id").selectExpr(
            *_INCIDENT_COLUMNS, "concat(findings, answers) AS findings"
        )
    return _build_reports(reduce(DataFrame.unionByName, closed_cases))


def investigate_and_recommend(
    warehouse: Warehouse, incidents: DataFrame, agent: Agent
) -> DataFrame:
    """Run :func:`investigate` and append a recommendation for each decided incident."""
    reports = investigate(warehouse, incidents, agent)
    decisions = reports.where("outcome = 'decided'").selectExpr(
        "*", f"'{new_batch_name()}' AS run_id", "NULL AS matched_rule_id"
    )
    warehouse.append(
        "triage_recommendations", as_recommendations(decisions, AGENT_NAME)
    )
    return reports


def answer_chats(
    warehouse: Warehouse,
    conversations: DataFrame,
    callers: DataFrame,
    policy: Policy,
    agent: Agent,
) -> DataFrame:
    """Answer each chat about the incident it references, masked for its user in ``callers (conv_id, caller)``.

    Returns the columns of :func:`investigate` and a JSON ``reply``. An unknown incident has the outcome 'not_found' and
    is never sent to the model. Each incident is investigated once for all privileged requesters and once for all
    others. No user gets more access than the warehouse's own caller. The queue and recommendations are not modified.
    """
    incidents = warehouse["incidents"]
    privileged_users = get_privileged_users(warehouse, policy).selectExpr(
        "`user` AS caller", "true AS privileged"
    )
    chats = resolve_requested_incidents(conversations, incidents).join(
        callers, "conv_id", "left"
    )
    requests = stage(
        lookup_join(chats, privileged_users, ["caller"]).fillna(False, ["privileged"])
    )

    def investigate_requests(privileged: bool) -> DataFrame:
        requested_ids = requests.where(
            f"found AND privileged = {privileged}"
        ).selectExpr("incident_ref AS incident_id")
        candidates = narrow(incidents, requested_ids, ["incident_id"])
        scoped_warehouse = warehouse if privileged else warehouse.as_caller(GUEST)
        reports = investigate(
            scoped_warehouse,
            filter_by_keys(candidates, "incident_id", requested_ids),
            agent,
        )
        return reports.selectExpr(
            "*", "incident_id AS incident_ref", f"{privileged} AS privileged"
        )

    responses = lookup_join(
        requests,
        investigate_requests(True).union(investigate_requests(False)),
        ["incident_ref", "privileged"],
    )
    recommendation_expr = (
        "struct(incident_id, recommended_play, rationale, evidence_calls)"
    )
    reply_expr = f"if(outcome = 'decided', to_json({recommendation_expr}), to_json(struct(outcome AS error, incident_ref)))"
    return responses.fillna({"outcome": "not_found", "turns": 0}).withColumn(
        "reply", expr(reply_expr)
    )


def _run_turn(cases: DataFrame, agent: Agent) -> DataFrame:
    """Prompt the model with each incident and its findings so far, then parse the tool ``calls`` or decision."""
    incident_expr = (
        f"concat('{INCIDENT_HEADING}', to_json(struct({', '.join(_INCIDENT_COLUMNS)})))"
    )
    raw_replies = agent.ask(
        cases,
        INSTRUCTIONS,
        rf"concat_ws('\n', {incident_expr}, findings.shown)",
        agent.model,
        agent.pace,
    )
    failed_expr = "error IS NOT NULL" if "error" in raw_replies.columns else "false"
    replies = raw_replies.selectExpr(
        *cases.columns, "reply", f"{failed_expr} AS failed"
    )
    calls_expr = f"array_distinct(array_compact(try_cast({reply_json_expr('tool_calls variant')}.tool_calls AS {_TOOL_CALLS_SCHEMA})))"
    replies = with_columns_evaluated_once(
        replies, calls=f"coalesce({calls_expr}, array())"
    )
    # A reply with tool calls is not final, even if it also contains a decision.
    return with_decision(
        replies.withColumn("reply", expr("if(size(calls) = 0, reply, NULL)"))
    ).drop("reply")


def _build_tool_requests(pending_cases: DataFrame, run_id: str) -> DataFrame:
    return pending_cases.selectExpr(
        "incident_id", "posexplode(calls) AS (place, call)"
    ).selectExpr(
        "incident_id",
        "place",
        "call.tool",
        "call.argument",
        "coalesce(call.page, 1) AS page",
        f"{call_id(run_id, 'call.tool', 'call.argument')} AS call_id",
    )


def _build_tool_findings(
    tool_calls: DataFrame, tool_outputs: DataFrame, page_rows: int
) -> DataFrame:
    """Collect one finding per tool call for each incident, containing the requested page of results."""
    join_keys = ["call_id", "page"]
    paged_outputs = tool_outputs.selectExpr(
        "call_id", f"(row_no - 1) DIV {page_rows} + 1 AS page", "row_no", "output"
    )
    pages = (
        lookup_join(
            paged_outputs,
            tool_calls.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(row_no, output))).output, ',') AS rows"
            )
        )
    )
    result_text_expr = f"""concat(
        '{RESULT_HEADING}{{"call":', to_json(struct(tool, argument, page)),
        ',"row_count":', string(row_count), ',"pages":', string((row_count + {page_rows - 1}) DIV {page_rows}),
        ',"rows":[', if(tool IN ({sql_string_list(TOOLS)}), coalesce(rows, ''), '{_UNKNOWN_TOOL_ERROR}'), ']}}')"""
    finding_expr = f"struct(struct(tool, argument, call_id, row_count) AS call, {result_text_expr} AS shown) AS finding"
    return (
        lookup_join(with_row_counts(tool_calls, tool_outputs), pages, join_keys)
        .groupBy("incident_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(place, {finding_expr}))).finding AS answers"
            )
        )
    )


def _build_reports(closed_cases: DataFrame) -> DataFrame:
    evidence_calls_expr = f"array_distinct(filter(findings.call, call -> call.tool IN ({sql_string_list(TOOLS)})))"
    return closed_cases.selectExpr(
        "*", f"{evidence_calls_expr} AS evidence_calls"
    ).selectExpr(
        "incident_id",
        "account_id",
        "indicator_value",
        """CASE WHEN failed THEN 'unanswered'
                WHEN size(calls) > 0 THEN 'out_of_turns'
                WHEN play IS NULL THEN 'no_valid_play'
                ELSE 'decided' END AS outcome""",
        "turns",
        "array_distinct(evidence_calls.tool) AS tools_called",
        f"{rows_in('evidence_calls')} AS evidence_rows",
        "play AS recommended_play",
        "rationale",
        "evidence_calls",
    )
