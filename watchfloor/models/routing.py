"""Route incidents to rules with a model. Only human-approved rules can be selected."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import with_columns_evaluated_once
from watchfloor.models.prompting import ModelInvoker, Model, ConcurrencyConfig, ask
from watchfloor.models.replies import reply_json_expr
from watchfloor.operators.joins import lookup_join
from watchfloor.runbook.review import approved_rules
from watchfloor.vocabulary import NO_RULE

# Every prompt includes the full runbook, which becomes impractical for most models at about this many rules.
MAX_PROMPT_RULES = 1_000

_RULE_ID_EXPR = f"{reply_json_expr('rule_id string')}.rule_id"

# Ledger validation predicate for routing replies. An unparseable reply does not mean that no rule matches.
HAS_RULE_ID = f"{_RULE_ID_EXPR} IS NOT NULL"


def build_routing_instructions(
    rules: DataFrame, max_rules: int = MAX_PROMPT_RULES
) -> str:
    """Build the prompt prefix that precedes each narrative: the task and the approved rules, ordered by id.

    Raises ``ValueError`` above ``max_rules`` instead of truncating. Set the limit to fit the model's context window.
    """
    rule_summaries = (
        approved_rules(rules)
        .select("rule_id", "scenario_hint", "symptom_pattern")
        .fillna("")
    )
    runbook = rule_summaries.orderBy("rule_id").take(max_rules + 1)
    if len(runbook) > max_rules:
        raise ValueError(
            f"over {max_rules} rules do not fit in a prompt; route with match_incidents instead"
        )
    return "\n".join(
        [
            "Decide which rule covers the symptoms observed in the incident at the end.",
            f'Answer with {{"rule_id": "<id>"}}, or with the id {NO_RULE} if no rule does.',
            *(
                f"{rule_id} is for {hint} and looks for: {pattern}"
                for rule_id, hint, pattern in runbook
            ),
            "INCIDENT: ",
        ]
    )


def route_with_model(
    incidents: DataFrame,
    rules: DataFrame,
    model: Model,
    pace: ConcurrencyConfig = ConcurrencyConfig(),
    max_rules: int = MAX_PROMPT_RULES,
    ask: ModelInvoker = ask,
) -> DataFrame:
    """Route incidents for the triage job, sending ``model`` only the runbook and each narrative.

    If ``ask`` is a ledger's ``answered`` method, incidents whose calls all fail are omitted and so remain new.
    """
    routed = parse_routing_replies(
        ask(
            incidents,
            build_routing_instructions(rules, max_rules),
            "narrative",
            model,
            pace,
        ),
        rules,
    )
    return routed.selectExpr(
        "*", "double(NULL) AS score", "CAST(array() AS array<string>) AS matched_tokens"
    )


def parse_routing_replies(replies: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each ``reply`` into ``answered_rule_id``, adding the match and scenario hint if that rule is approved.

    Filter out rows with no ledger reply first, or they will be mistaken for a 'NONE' decision.
    """
    parsed_replies = with_columns_evaluated_once(
        replies, answered_rule_id=_RULE_ID_EXPR
    ).drop("reply")
    approved = approved_rules(rules).selectExpr(
        "rule_id AS answered_rule_id", "rule_id AS matched_rule_id", "scenario_hint"
    )
    return lookup_join(parsed_replies, approved, ["answered_rule_id"]).fillna(
        NO_RULE, ["matched_rule_id"]
    )
