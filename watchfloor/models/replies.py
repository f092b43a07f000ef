"""Parse model replies and user chat messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.jsontext import extract_json_object, parse_json_strict
from watchfloor.functions.measures import finite_or_null
from watchfloor.functions.sql import with_columns_evaluated_once, sql_string_list
from watchfloor.functions.text import trim_whitespace
from watchfloor.operators.joins import lookup_join
from watchfloor.runbook.mining import rule_id
from watchfloor.vocabulary import PLAYS

# Parse every field as a string first, so a type mismatch invalidates only that field instead of the whole rule.
_DRAFT_RULE_SCHEMA = (
    "struct<rule_id string, name string, scenario_hint string, symptom_pattern string, action_plan string, "
    "rationale string, evidence_count string, confidence string>"
)


def reply_json_expr(fields: str) -> str:
    """Return SQL that parses ``fields`` from the JSON object embedded in ``reply``, or null if there is none."""
    return parse_json_strict(extract_json_object("reply"), f"struct<{fields}>")


def parse_draft_rules(replies: DataFrame) -> DataFrame:
    """Explode each reply's ``rules`` list into typed rows, filling missing fields with defaults."""
    drafts_expr = f"transform({reply_json_expr('rules array<string>')}.rules, element -> {parse_json_strict('element', _DRAFT_RULE_SCHEMA)})"
    rule_id_expr = f"coalesce(nullif(draft.rule_id, ''), {rule_id('place + 1')})"
    return replies.selectExpr(
        "* EXCEPT (reply)", f"posexplode({drafts_expr}) AS (place, draft)"
    ).selectExpr(
        "* EXCEPT (place, draft)",
        "place + 1 AS position",
        f"{rule_id_expr} AS rule_id",
        f"coalesce(nullif(draft.name, ''), {rule_id_expr}) AS name",
        *(
            f"coalesce(draft.{field}, '') AS {field}"
            for field in ("scenario_hint", "symptom_pattern", "rationale")
        ),
        "coalesce(try_cast(try_cast(draft.evidence_count AS double) AS int), 0) AS evidence_count",
        f"coalesce({finite_or_null('try_cast(draft.confidence AS double)')}, 0) AS confidence",
        "draft.action_plan",
    )


def with_decision(replies: DataFrame) -> DataFrame:
    """Add each reply's recommended ``play`` (null if not an allowed play) and its ``rationale``."""
    return with_columns_evaluated_once(
        replies, _decision=reply_json_expr("recommended_play string, rationale string")
    ).selectExpr(
        "* EXCEPT (_decision)",
        f"if(_decision.recommended_play IN ({sql_string_list(PLAYS)}), _decision.recommended_play, NULL) AS play",
        "coalesce(_decision.rationale, '') AS rationale",
    )


def resolve_requested_incidents(
    conversations: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return the incident each chat references and whether it exists.

    The reference is the first incident id in the user's last message, falling back to the whole message.
    """
    last_message_expr = (
        "max(struct(turn, coalesce(text, '') AS text)) FILTER (WHERE role = 'user')"
    )
    messages = conversations.groupBy("conv_id").agg(
        expr(f"coalesce({last_message_expr}.text, '') AS message")
    )
    incident_ref_expr = (
        f"coalesce(regexp_substr(message, 'INC-[0-9]+'), {trim_whitespace('message')})"
    )
    requests = messages.selectExpr("conv_id", f"{incident_ref_expr} AS incident_ref")
    known_incidents = incidents.selectExpr(
        "incident_id AS incident_ref", "true AS found"
    )
    return lookup_join(requests, known_incidents, ["incident_ref"]).fillna(
        False, ["found"]
    )
