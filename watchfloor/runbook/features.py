"""Extract symptoms, steps, plays and the outcome from free-text case notes."""

from pyspark.sql import DataFrame

from watchfloor.functions.text import normalize_text, find_tokens, trim_whitespace
from watchfloor.vocabulary import INVESTIGATIVE_STEPS, PLAYS, SYMPTOMS

# Investigation columns passed through to the feature table.
CASE_COLUMNS = ("investigation_id", "related_account_id", "title", "severity")

# SQL expression for the normalized investigation text that is searched for tokens.
CASE_TEXT = normalize_text(r"concat_ws('\n', summary, detailed_notes)")

FEATURE_VOCABULARIES = {
    "symptoms": SYMPTOMS,
    "investigative_steps": INVESTIGATIVE_STEPS,
    "containment_actions": PLAYS,
}


def extract_features(investigations: DataFrame) -> DataFrame:
    """Build the feature table by searching the normalized summary and notes for vocabulary tokens.

    ``raw_reply`` is null; it is only populated when a language model extracts the features instead.
    """
    outcome_expr = trim_whitespace(
        r"regexp_extract(detailed_notes, r'Outcome: ([^.]*+)\.', 1)"
    )
    text_df = investigations.selectExpr("*", f"{CASE_TEXT} AS text")
    return text_df.selectExpr(
        *CASE_COLUMNS,
        *(
            f"{find_tokens('text', tokens)} AS {name}"
            for name, tokens in FEATURE_VOCABULARIES.items()
        ),
        f"nullif({outcome_expr}, '') AS outcome",
        "string(NULL) AS raw_reply",
    )
