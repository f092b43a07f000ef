"""Extract features from case notes with a model, which also detects symptoms that the analyst paraphrased."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import with_columns_evaluated_once
from watchfloor.models.prompting import ModelInvoker, Model, ConcurrencyConfig, ask
from watchfloor.models.replies import reply_json_expr
from watchfloor.runbook.features import CASE_COLUMNS, FEATURE_VOCABULARIES

INSTRUCTIONS = "\n".join(
    [
        "Below is the record of a security investigation. Describe it as one JSON object with these keys.",
        *(
            f"{name}: a list of those that apply out of {', '.join(tokens)}."
            for name, tokens in FEATURE_VOCABULARIES.items()
        ),
        "outcome: how the case ended, in the record's own words.",
        "",
    ]
)

_PARSED_FEATURES = reply_json_expr(
    ", ".join([*(f"{name} variant" for name in FEATURE_VOCABULARIES), "outcome string"])
)

# Validation predicate for extraction replies, for use with ``ReplyLedger.expecting``.
HAS_FEATURES = f"{_PARSED_FEATURES} IS NOT NULL"


def extract_with_model(
    investigations: DataFrame,
    model: Model,
    pace: ConcurrencyConfig = ConcurrencyConfig(),
    ask: ModelInvoker = ask,
) -> DataFrame:
    """Extract feature table rows with ``model``, including the ``prompt_tail`` sent and the ``raw_reply``.

    An investigation whose reply cannot be ``parsed`` keeps its row, with null features.
    """
    prompt_tail_expr = r"concat('SUMMARY: ', coalesce(summary, ''), '\nNOTES: ', coalesce(detailed_notes, ''))"
    prompts = investigations.selectExpr(
        *CASE_COLUMNS, f"{prompt_tail_expr} AS prompt_tail"
    )
    replies = ask(prompts, INSTRUCTIONS, "prompt_tail", model, pace)
    return with_columns_evaluated_once(replies, features=_PARSED_FEATURES).selectExpr(
        *prompts.columns,
        "features IS NOT NULL AS parsed",
        *(
            f"try_cast(features.{name} AS array<string>) AS {name}"
            for name in FEATURE_VOCABULARIES
        ),
        "features.outcome",
        "reply AS raw_reply",
    )
