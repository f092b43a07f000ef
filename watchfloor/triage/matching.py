"""Route each incident to the approved rule that best matches its narrative.

A rule's score is the total weight of its tokens found in the narrative. A token's weight is one over the number of rules
containing it, so a rule-specific symptom outweighs a common one. Ties are broken by higher evidence count, then lower
rule id. Weights are scaled to integers, so sums and ties are exact.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from watchfloor.functions.text import normalize_text, normalize_pattern_tokens
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.mentions import (
    BYTES_PER_PASS,
    TERM_BYTES_EXPR,
    split_into_passes,
    search_texts,
)
from watchfloor.runbook.review import approved_rules
from watchfloor.vocabulary import NO_RULE

# A candidate rule for a narrative; the smallest struct is the best match. With hundreds of rules, the scaled score can
# overflow every Spark numeric type, so it is subtracted from a fixed upper bound and compared as binary.
_CANDIDATE_SCHEMA = (
    "shortfall binary, no_evidence boolean, less_evidence bigint, rule_id string, scenario_hint string, score double, "
    "matched_tokens array<string>"
)


def new_incidents(incidents: DataFrame) -> DataFrame:
    """Return new incidents without the ground-truth label, to prevent label leakage into triage."""
    return incidents.where("status = 'new'").drop("status", "scenario_label")


def uncovered_incidents(incidents: DataFrame) -> DataFrame:
    """Return incidents that no rule matched, without the ground-truth label."""
    return incidents.where("status = 'uncovered'").drop("status", "scenario_label")


def match_incidents(
    incidents: DataFrame, rules: DataFrame, pass_bytes: int = BYTES_PER_PASS
) -> DataFrame:
    """Add ``matched_rule_id``, ``scenario_hint``, ``score`` and ``matched_tokens`` to each incident.

    A single automaton built from all rule tokens scans each narrative once, without a shuffle. Only rules with at least
    one matching token are scored.
    """
    tokens = approved_rules(rules).selectExpr(
        f"explode({normalize_pattern_tokens('symptom_pattern')}) AS token",
        "rule_id",
        "scenario_hint",
        "evidence_count",
    )
    terms = lookup_join(
        tokens, tokens.groupBy("token").agg(expr("count(*) AS holders")), ["token"]
    )
    # The distinct per-token rule counts sum to at most the number of terms, so the collected set is small.
    size_bytes, rule_counts = terms.selectExpr(
        TERM_BYTES_EXPR, "collect_set(holders)"
    ).first()
    scale = math.lcm(*rule_counts)
    byte_width = scale.bit_length() // 8 + 5

    def select_best_candidate(matched_terms: list[tuple]) -> tuple | None:
        weights_by_rule = defaultdict(dict)
        for token, *rule, rule_count in matched_terms:
            weights_by_rule[tuple(rule)][token] = scale // rule_count
        candidates = []
        for (rule_id, hint, evidence_count), token_weights in weights_by_rule.items():
            scaled_score = sum(token_weights.values())
            sort_key = (
                (256**byte_width - scaled_score).to_bytes(byte_width),
                evidence_count is None,
                -(evidence_count or 0),
                rule_id,
            )
            candidates.append(
                (*sort_key, hint, scaled_score / scale, sorted(token_weights))
            )
        return min(candidates, key=lambda candidate: candidate[:4], default=None)

    passes = split_into_passes(terms, "rule_id", size_bytes, pass_bytes)
    return search_texts(
        incidents,
        normalize_text("narrative"),
        passes,
        select_best_candidate,
        _CANDIDATE_SCHEMA,
        least,
    ).selectExpr(
        *incidents.columns,
        f"coalesce(found.rule_id, '{NO_RULE}') AS matched_rule_id",
        "found.scenario_hint",
        "coalesce(found.score, 0) AS score",
        "coalesce(found.matched_tokens, array()) AS matched_tokens",
    )


def routing_changes(
    incidents: DataFrame, rules: DataFrame, updated_rules: DataFrame
) -> DataFrame:
    """Count incidents by their matched rule before and after replacing ``rules`` with ``updated_rules``.

    Token weights depend on all rules sharing the token, so a new rule can also move incidents between existing rules.
    """
    current_matches = match_incidents(incidents, rules).selectExpr(
        "incident_id", "narrative", "matched_rule_id AS rule_now"
    )
    comparison = match_incidents(current_matches, updated_rules).withColumnRenamed(
        "matched_rule_id", "rule_afterwards"
    )
    return comparison.groupBy("rule_now", "rule_afterwards").agg(
        expr("count(*) AS incidents")
    )
