"""Induce rules from past investigations and from gaps, the incidents that triage left uncovered.

The vocabulary consists of the known symptoms plus new terms that are frequent in the gaps. Spark aggregates all cases into
patterns of tokens, steps and plays, and a weighted greedy set cover (Chvátal, "A greedy heuristic for the set-covering
problem", 1979) selects the token groups that cover the most cases. Scenarios and labels are not used.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrays_overlap, expr

from watchfloor.functions.sql import nested_literal, create_literal_df, to_columns
from watchfloor.functions.text import normalize_text, find_tokens
from watchfloor.operators.mentions import with_mentions
from watchfloor.runbook.features import CASE_TEXT
from watchfloor.runbook.mining import action_plan
from watchfloor.session import scratch_tables
from watchfloor.vocabulary import INVESTIGATIVE_STEPS, PLAYS, SYMPTOMS

# The play a rule recommends when none of its matching investigations took one.
FALLBACK_PLAY = "manual_review"

# Matches a maximal run of letters and underscores that contains both, since detectors name findings in snake_case.
_TERM_PATTERN = "(?<![A-Za-z_])(?:[A-Za-z]++_|_++[A-Za-z])[A-Za-z_]*+"

_DRAFT_SCHEMA = (
    "rule_id string, name string, scenario_hint string, symptom_pattern string, action_plan string, rationale string, "
    "evidence_count bigint, confidence double"
)


@dataclass(frozen=True)
class InductionConfig:
    """Bounds on the number of rules, and the minimum share of gaps a term must occur in to count as a symptom."""

    min_rules: int = 6
    max_rules: int = 10
    min_share: Fraction = Fraction(1, 200)

    def __post_init__(self) -> None:
        if not 1 <= self.min_rules <= min(self.max_rules, len(SYMPTOMS)):
            raise ValueError(
                f"min_rules is at least 1, and at most max_rules and {len(SYMPTOMS)}"
            )


@dataclass(frozen=True)
class Support:
    """Counts of the investigations and gaps matching a set of tokens, with investigation counts per step and play."""

    cases: int
    gaps: int
    taken: dict[str, int]

    @property
    def play(self) -> str | None:
        """The most frequent play, with ties broken alphabetically."""
        return min(
            (play for play in PLAYS if self.taken[play]),
            key=lambda name: (-self.taken[name], name),
            default=None,
        )

    @property
    def followed(self) -> int:
        return self.taken.get(self.play, 0)

    @property
    def weight(self) -> int:
        return self.cases + self.gaps

    @property
    def gain(self) -> int:
        """The score of a rule for these tokens: gaps covered plus correct cases, minus incorrect cases."""
        return self.gaps + self.followed - (self.cases - self.followed)


_NO_SUPPORT = Support(0, 0, dict.fromkeys((*INVESTIGATIVE_STEPS, *PLAYS), 0))


def find_emerging_terms(
    gaps: DataFrame, min_share: Fraction = InductionConfig.min_share
) -> DataFrame:
    """Return each snake_case ``token`` found in at least ``min_share`` of the gap narratives, with its ``incidents`` count."""
    terms_expr = f"array_distinct(transform(regexp_extract_all(narrative, '{_TERM_PATTERN}', 0), term -> lower(term)))"
    counts = (
        gaps.selectExpr(f"explode_outer({terms_expr}) AS token")
        .groupBy("token")
        .agg(expr("count(*) AS incidents"))
    )
    is_frequent = (
        f"incidents * {min_share.denominator} >= {gaps.count() * min_share.numerator}"
    )
    return counts.where(f"token IS NOT NULL AND {is_frequent}")


def build_symptom_vocabulary(gaps: DataFrame, min_share: Fraction) -> set[str]:
    """Return the known symptoms plus the terms from :func:`find_emerging_terms`.

    The number of terms collected to the driver is at most the average per narrative divided by ``min_share``.
    """
    return {
        *SYMPTOMS,
        *(row.token for row in find_emerging_terms(gaps, min_share).collect()),
    }


def aggregate_case_patterns(
    investigations: DataFrame, gaps: DataFrame, vocabulary: Collection[str]
) -> DataFrame:
    """Count ``cases`` and ``gaps`` for each combination of ``mentions`` and the steps and plays ``taken``."""
    cases = investigations.selectExpr(f"{CASE_TEXT} AS text").selectExpr(
        "text",
        f"{find_tokens('text', (*INVESTIGATIVE_STEPS, *PLAYS))} AS taken",
        "false AS is_gap",
    )
    texts = cases.union(gaps.selectExpr(normalize_text("narrative"), "array()", "true"))
    aggregates = to_columns("count_if(NOT is_gap) AS cases", "count_if(is_gap) AS gaps")
    tokens = create_literal_df(
        gaps.sparkSession,
        [{"token": token} for token in sorted(vocabulary)],
        "token string",
    )
    return (
        with_mentions(texts, "text", tokens)
        .groupBy("mentions", "taken")
        .agg(*aggregates)
    )


def induce_rules(
    investigations: DataFrame,
    gaps: DataFrame,
    config: InductionConfig = InductionConfig(),
) -> DataFrame:
    """Draft rules that partition the vocabulary, numbered in selection order.

    A rule's evidence is the investigations that mention any of its tokens. Its plan runs the tools used by more than
    half of them, then recommends their most frequent play. Its confidence is the share that took that play.
    """
    vocabulary = build_symptom_vocabulary(gaps, config.min_share)
    with scratch_tables(gaps.sparkSession) as materialize:
        patterns = materialize(
            aggregate_case_patterns(investigations, gaps, vocabulary)
        )
        return draft_rules(patterns, partition_vocabulary(patterns, vocabulary, config))


def draft_rules(
    patterns: DataFrame, groups: Sequence[Sequence[str]], first_number: int = 1
) -> DataFrame:
    """Draft one rule per token group from the :func:`aggregate_case_patterns` rows that mention any of its tokens."""
    matching_groups_expr = "transform(groups, (tokens, number) -> if(arrays_overlap(tokens, mentions), number, NULL))"
    patterns_with_groups = patterns.withColumn(
        "groups", nested_literal(groups, "array<array<string>>")
    )
    support = _aggregate_support(
        patterns_with_groups, f"array_compact({matching_groups_expr})"
    )
    drafts = [
        _build_draft_rule(first_number + i, group, support.get(i, _NO_SUPPORT))
        for i, group in enumerate(groups)
    ]
    return create_literal_df(patterns.sparkSession, drafts, _DRAFT_SCHEMA)


def select_token_groups(
    patterns: DataFrame,
    total_support: dict[str, Support],
    gain_fn: Callable[[Support], int],
    max_groups: int,
) -> tuple[list[list[str]], dict[str, Support]]:
    """Greedily select token groups, each starting with its seed. Return the groups and the support left uncovered.

    ``total_support`` is the :func:`token_support` of the patterns. Each seed is the token that maximizes ``gain_fn`` on
    the uncovered patterns. Another token joins its group if it has no conflicting play and the seed covers most of its
    uncovered weight, which avoids pairwise co-occurrence counts. The search stops when no token has a positive gain.
    """
    groups: list[list[str]] = []
    assigned, uncovered = [], total_support
    while uncovered and len(groups) < max_groups:
        seed = min(uncovered, key=lambda token: (-gain_fn(uncovered[token]), token))
        if gain_fn(uncovered[seed]) <= 0:
            break
        remaining = token_support(patterns, [*assigned, seed])
        cooccurring = [
            token
            for token in sorted(uncovered.keys() - {seed})
            if total_support[token].play in (None, total_support[seed].play)
            and 2 * remaining.get(token, _NO_SUPPORT).weight < uncovered[token].weight
        ]
        groups.append([seed, *cooccurring])
        assigned += groups[-1]
        uncovered = token_support(patterns, assigned) if cooccurring else remaining
    return groups, uncovered


def partition_vocabulary(
    patterns: DataFrame,
    vocabulary: Collection[str],
    config: InductionConfig = InductionConfig(),
) -> list[list[str]]:
    """Partition ``vocabulary`` into groups that cover the :func:`aggregate_case_patterns` rows, each with its seed first.

    Up to ``max_rules - 1`` groups are selected by gain. An unassigned token joins the first group with the same play
    if most of its cases took that play or are already covered. All other tokens form a final catch-all group. If
    there are fewer than ``min_rules`` groups, the largest are split.
    """
    total_support = token_support(patterns)
    groups, uncovered = select_token_groups(
        patterns, total_support, lambda support: support.gain, config.max_rules - 1
    )
    group_by_play = {total_support[group[0]].play: group for group in reversed(groups)}
    catch_all = []
    for token in sorted(set(vocabulary).difference(*groups)):
        stats = total_support.get(token, _NO_SUPPORT)
        can_merge = (
            2 * stats.followed > stats.cases
            or 2 * uncovered.get(token, _NO_SUPPORT).weight < stats.weight
        )
        (group_by_play.get(stats.play, catch_all) if can_merge else catch_all).append(
            token
        )
    groups += [catch_all] if catch_all else []
    while len(groups) < config.min_rules:
        groups.append([max(groups, key=len).pop()])
    return groups


def token_support(
    patterns: DataFrame, excluded_tokens: Sequence[str] = ()
) -> dict[str, Support]:
    """Compute each token's support over the patterns that mention none of ``excluded_tokens``."""
    return _aggregate_support(
        patterns.where(
            ~arrays_overlap(
                "mentions", nested_literal(excluded_tokens, "array<string>")
            )
        ),
        "mentions",
    )


def symptom_pattern(tokens: Collection[str]) -> str:
    return ", ".join(sorted(tokens))


def _aggregate_support(patterns: DataFrame, keys_expr: str) -> dict:
    """Sum the pattern counts for each element (a token or rule index) of the array expression ``keys_expr``."""
    taken_entries = ", ".join(
        f"'{name}', sum(if(array_contains(taken, '{name}'), cases, 0))"
        for name in _NO_SUPPORT.taken
    )
    aggregates = to_columns("sum(cases)", "sum(gaps)", f"map({taken_entries})")
    rows: list[Row] = (
        patterns.selectExpr("*", f"explode({keys_expr}) AS key")
        .groupBy("key")
        .agg(*aggregates)
        .collect()
    )
    return {key: Support(*counts) for key, *counts in rows}


def _build_draft_rule(position: int, group: Sequence[str], support: Support) -> dict:
    tools = sorted(
        step for step in INVESTIGATIVE_STEPS if 2 * support.taken[step] > support.cases
    )
    return {
        "rule_id": f"RB-{position:03d}",
        "name": group[0].replace("_", " ").strip().capitalize(),
        "scenario_hint": group[0],
        "symptom_pattern": symptom_pattern(group),
        "action_plan": action_plan(tools, support.play or FALLBACK_PLAY),
        "rationale": (
            f"{support.followed} of {support.cases} such investigations took this play, "
            f"and {support.gaps} uncovered incidents show these symptoms."
        ),
        "evidence_count": support.cases,
        "confidence": support.followed / max(support.cases, 1),
    }
