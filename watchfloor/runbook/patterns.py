"""Aggregate co-occurring symptoms and the responses to them."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import to_columns, sql_string_list
from watchfloor.functions.text import normalize_text, signature
from watchfloor.vocabulary import SYMPTOMS


def list_signature_expr(tokens: str) -> str:
    """Build a SQL expression that deduplicates, sorts and joins an array of tokens into a canonical string."""
    return f"concat_ws(',', sort_array(array_distinct({tokens})))"


def with_symptom_signature(incidents: DataFrame) -> DataFrame:
    """Add ``symptom_signature``: the symptoms mentioned in each narrative, sorted and comma-separated."""
    normalized = incidents.selectExpr("*", f"{normalize_text('narrative')} AS _text")
    return normalized.selectExpr(
        "* EXCEPT (_text)", f"{signature('_text', SYMPTOMS)} AS symptom_signature"
    )


def response_patterns(features: DataFrame) -> DataFrame:
    """Return the investigation count and distinct outcomes for each combination of symptoms and plays."""
    signature_columns = ("symptom_signature", "containment_signature")
    cases = features.selectExpr(
        f"{list_signature_expr('symptoms')} AS symptom_signature",
        f"{list_signature_expr('containment_actions')} AS containment_signature",
        "outcome",
    )
    # Pre-aggregate by outcome to reduce skew from common patterns, so only distinct outcomes are collected.
    outcome_counts = cases.groupBy(*signature_columns, "outcome").count()
    return outcome_counts.groupBy(*signature_columns).agg(
        *to_columns(
            "sum(count) AS support", "sort_array(collect_list(outcome)) AS outcomes"
        )
    )


def unlisted_symptoms(incidents: DataFrame) -> DataFrame:
    """Find snake_case words in the narratives that are not known symptoms, with incident and account counts.

    Detectors name their findings in snake_case, so a frequent word indicates a symptom missing from the
    vocabulary. Words inside paths, addresses and file names are excluded.
    """
    word_regex = r"r'(?<![\w/@.-])[a-z]++(?:_[a-z]++)++(?![\w/@-]|\.\w)'"
    unlisted_expr = f"array_except(regexp_extract_all(lower(narrative), {word_regex}, 0), array({sql_string_list(SYMPTOMS)}))"
    return _aggregate_incidents(
        incidents.selectExpr("*", f"explode({unlisted_expr}) AS token"), "token"
    )


def incident_patterns(incidents: DataFrame) -> DataFrame:
    """Return the incident count, account count and time range for each symptom signature."""
    return _aggregate_incidents(with_symptom_signature(incidents), "symptom_signature")


def _aggregate_incidents(incidents: DataFrame, group_key: str) -> DataFrame:
    aggregates = to_columns(
        "count(*) AS support",
        "count(DISTINCT account_id) AS accounts",
        "min(created_at) AS first_seen",
        "max(created_at) AS last_seen",
    )
    return incidents.groupBy(group_key).agg(*aggregates)
