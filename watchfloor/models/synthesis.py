"""Use a model to generalise patterns from past investigations into named rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import to_columns, sql_string_list
from watchfloor.models.ledger import ReplyLedger
from watchfloor.models.prompting import ModelInvoker, Model, ConcurrencyConfig, ask
from watchfloor.models.replies import parse_draft_rules
from watchfloor.plans.repair import repair_and_validate_rules
from watchfloor.runbook.mining import scenario_plan
from watchfloor.runbook.patterns import list_signature_expr
from watchfloor.session import checkpoint
from watchfloor.vocabulary import INVESTIGATIVE_STEPS, PLAYS, SCENARIOS, SYMPTOMS

EVIDENCE_HEADING = "PATTERNS:"

INSTRUCTIONS = "\n".join(
    [
        "Write an incident-response runbook of six to ten rules, one per threat scenario, that covers the patterns",
        "below. Each pattern is a set of symptoms, the number of investigations that showed it, and how many of",
        "those used each tool and took each play.",
        'Answer with {"rules": [...]}. A rule has rule_id (RB-001, RB-002, ...), name, scenario_hint,',
        "symptom_pattern (symptoms joined by commas), action_plan, rationale, evidence_count and confidence (0 to 1).",
        f"A plan calls tools and ends by recommending one of these plays: {', '.join(PLAYS)}.",
        "These are the known scenario hints, each with its usual plan:",
        *(f"{scenario.name}: {scenario_plan(scenario)}" for scenario in SCENARIOS),
        EVIDENCE_HEADING,
        "",
    ]
)


def summarize_patterns(features: DataFrame) -> DataFrame:
    """Aggregate investigations by their set of known symptoms, with counts per tool and play.

    The vocabulary bounds the output at 2^13 short rows, regardless of the number of investigations.
    """

    def token_counts_expr(column: str, tokens: tuple[str, ...]) -> str:
        map_entries = ", ".join(
            f"'{token}', count_if(array_contains({column}, '{token}'))"
            for token in tokens
        )
        return f"map_filter(map({map_entries}), (token, cases) -> cases > 0)"

    symptoms_expr = list_signature_expr(
        f"array_intersect(symptoms, array({sql_string_list(SYMPTOMS)}))"
    )
    return features.groupBy(expr(f"{symptoms_expr} AS symptoms")).agg(
        *to_columns(
            "count(*) AS support",
            f"{token_counts_expr('investigative_steps', INVESTIGATIVE_STEPS)} AS tools",
            f"{token_counts_expr('containment_actions', PLAYS)} AS plays",
        )
    )


def draft_with_model(
    features: DataFrame, model: Model, ask: ModelInvoker = ask
) -> DataFrame:
    """Draft rules from one prompt containing the full :func:`summarize_patterns` output, most frequent pattern first.

    The drafts are validated later by the runbook job. Duplicate rule ids get a suffix.
    """
    lines_expr = "sort_array(collect_list(struct(-support, to_json(struct(symptoms, support, tools, plays)) AS line))).line"
    evidence = summarize_patterns(features).selectExpr(
        rf"array_join({lines_expr}, '\n') AS evidence"
    )
    drafts = parse_draft_rules(
        ask(evidence, INSTRUCTIONS, "evidence", model, ConcurrencyConfig()).select(
            "reply"
        )
    )
    is_duplicate_expr = "row_number() OVER (PARTITION BY rule_id ORDER BY position) > 1"
    return drafts.withColumn(
        "rule_id",
        expr(f"if({is_duplicate_expr}, concat(rule_id, '#', position), rule_id)"),
    )


def draft_with_ledger(
    features: DataFrame, model: Model, ledger: ReplyLedger
) -> DataFrame:
    """Run :func:`draft_with_model`, invalidating the cached reply if it contains no valid rule.

    Otherwise every later run on the same investigations would reuse the invalid drafts and fail the same way.
    """

    def ask_and_validate(*args: object) -> DataFrame:
        replies = checkpoint(ledger.ask(*args))
        if (
            repair_and_validate_rules(parse_draft_rules(replies.select("reply")))
            .where("kept")
            .isEmpty()
        ):
            ledger.withdraw(replies, "no drafted rule has a valid plan")
        return replies

    return draft_with_model(features, model, ask_and_validate)
