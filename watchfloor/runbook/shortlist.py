"""Select a shortlist for review from hundreds of proposed rules.

Drafts overlap heavily, so those that score best individually are mostly near-duplicates. A weighted greedy set
cover credits each rule only with the incidents that no approved or previously selected rule matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, expr

from watchfloor.functions.measures import expected_play
from watchfloor.functions.sql import nested_literal, create_literal_df, to_columns
from watchfloor.functions.text import normalize_text, normalize_pattern_tokens
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.mentions import with_mentions
from watchfloor.plans.binding import with_plan_summary
from watchfloor.plans.validation import find_plan_problems
from watchfloor.runbook.review import approved_rules
from watchfloor.session import scratch_tables

SHORTLIST_LENGTH = 10

_SHORTLIST_SCHEMA = "position int, rule_id string, play string, recovered bigint, correct bigint, wrong bigint, at_risk bigint"


def shortlist(
    rules: DataFrame, incidents: DataFrame, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Select up to ``length`` proposed rules with a valid plan and a play. ``position`` is the selection order.

    ``recovered`` counts the incidents a rule newly covers, and ``correct`` and ``wrong`` count those whose labels agree
    or disagree with its play. ``at_risk`` counts already covered incidents for which it would recommend a wrong play
    that no matching approved rule has. The gain is +1 per recovered incident (-1 instead if wrong) and -1 per at-risk
    incident. Rules are selected by highest gain, then lowest id, until none has a positive gain.

    An incident matching several selected rules is attributed to the first, whereas triage assigns it to the best match.

    Narratives are scanned once. Each selection then costs one aggregation over the distinct token sets they mention.
    """
    with scratch_tables(rules.sparkSession) as materialize:
        candidates = materialize(_get_candidate_rules(rules))
        candidate_tokens = candidates.selectExpr(
            "rule_id", "play", "explode(tokens) AS token"
        )
        patterns = materialize(
            _aggregate_patterns(
                incidents, candidate_tokens.select("token"), approved_rules(rules)
            )
        )

        covered_matches = _match_patterns_to_rules(
            patterns.where("is_covered"), candidate_tokens
        )
        at_risk_matches = covered_matches.where(
            "play <> expected AND NOT array_contains(bids, play)"
        )
        risk_counts = at_risk_matches.groupBy("rule_id").agg(
            expr("sum(count) AS at_risk")
        )
        candidates_with_risk = materialize(
            lookup_join(candidates.drop("play"), risk_counts, ["rule_id"]).fillna(
                0, ["at_risk"]
            )
        )
        uncovered_matches, selected = (
            materialize(
                _match_patterns_to_rules(
                    patterns.where("NOT is_covered"), candidate_tokens
                )
            ),
            [],
        )
        while len(selected) < length and (
            best := _rank_by_gain(uncovered_matches, candidates_with_risk).first()
        ):
            selected.append(best.asDict() | {"position": len(selected) + 1})
            uncovered_matches = uncovered_matches.where(
                ~arrays_overlap(
                    "mentions", nested_literal(best.tokens, "array<string>")
                )
            )
    return create_literal_df(rules.sparkSession, selected, _SHORTLIST_SCHEMA)


def consolidate(
    rules: DataFrame, incidents: DataFrame, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Run :func:`shortlist` with both approved and proposed rules as candidates, and add an ``advice`` column.

    Selected rules get 'keep' or 'approve'. Other approved rules get 'withdraw', with nulls in the remaining columns.
    This optimizes for few rules rather than play accuracy, so evaluate the advice with a replay before applying it.
    """
    selected = shortlist(
        rules.replace("approved", "proposed", ["status"]), incidents, length
    )
    approved = approved_rules(rules).selectExpr("rule_id", "true AS in_use")
    advice_expr = "CASE WHEN position IS NULL THEN 'withdraw' WHEN in_use THEN 'keep' ELSE 'approve' END AS advice"
    return selected.join(approved, "rule_id", "full").selectExpr(
        *selected.columns, advice_expr
    )


def _get_candidate_rules(rules: DataFrame) -> DataFrame:
    proposed = rules.where("status = 'proposed'")
    valid_rules = (
        with_plan_summary(proposed)
        .where("play IS NOT NULL")
        .join(find_plan_problems(proposed), "rule_id", "left_anti")
    )
    return valid_rules.selectExpr(
        "rule_id", "play", f"{normalize_pattern_tokens('symptom_pattern')} AS tokens"
    )


def _aggregate_patterns(
    incidents: DataFrame, candidate_tokens: DataFrame, approved: DataFrame
) -> DataFrame:
    """Count incidents by ``mentions`` and ``expected`` play, with the plays of matching ``approved`` rules as ``bids``."""
    approved_tokens = with_plan_summary(approved).selectExpr(
        "play", f"explode({normalize_pattern_tokens('symptom_pattern')}) AS token"
    )
    plays_by_token = approved_tokens.groupBy("token").agg(
        expr("collect_set(play) AS plays")
    )
    incident_mentions = with_mentions(
        incidents,
        normalize_text("narrative"),
        candidate_tokens.union(plays_by_token.select("token")),
    )
    pattern_counts = incident_mentions.groupBy(
        "mentions", expr(f"{expected_play('scenario_label')} AS expected")
    ).count()
    patterns_with_plays = lookup_join(
        pattern_counts.selectExpr("*", "explode_outer(mentions) AS token"),
        plays_by_token,
        ["token"],
    )
    coverage_aggregates = to_columns(
        "count(plays) > 0 AS is_covered", "flatten(collect_set(plays)) AS bids"
    )
    return patterns_with_plays.groupBy(*pattern_counts.columns).agg(
        *coverage_aggregates
    )


def _match_patterns_to_rules(
    patterns: DataFrame, candidate_tokens: DataFrame
) -> DataFrame:
    """Join each pattern to its matching rules, deduplicating pairs that match on several tokens."""
    return (
        patterns.selectExpr("*", "explode(mentions) AS token")
        .join(candidate_tokens, "token")
        .drop("token")
        .distinct()
    )


def _rank_by_gain(matches: DataFrame, candidates_with_risk: DataFrame) -> DataFrame:
    aggregates = to_columns(
        "sum(count) AS recovered",
        "sum(if(play = expected, count, 0)) AS correct",
        "sum(if(play <> expected, count, 0)) AS wrong",
    )
    scored = (
        matches.groupBy("rule_id", "play")
        .agg(*aggregates)
        .join(candidates_with_risk, "rule_id")
    )
    gain = expr("recovered - 2 * wrong - at_risk")
    return scored.where(gain > 0).orderBy(gain.desc(), "rule_id")
