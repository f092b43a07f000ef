"""Backtest rules against historical incidents before approval."""

from pyspark.sql import DataFrame

from watchfloor.functions.measures import expected_play
from watchfloor.functions.sql import to_columns
from watchfloor.functions.text import normalize_text, normalize_pattern_tokens
from watchfloor.operators.mentions import with_mentions
from watchfloor.plans.binding import with_plan_summary


def backtest(rules: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute how often each rule would fire in isolation, and the precision of its play.

    Narratives are scanned once for the tokens of all rules. Incidents are then pre-aggregated by matched tokens
    and expected play, so rules are joined to a few groups instead of every incident.
    """
    tokens_df = rules.selectExpr(
        "rule_id", f"explode({normalize_pattern_tokens('symptom_pattern')}) AS token"
    )
    incident_groups_df = (
        with_mentions(incidents, normalize_text("narrative"), tokens_df)
        .selectExpr("mentions", f"{expected_play('scenario_label')} AS expected")
        .groupBy("mentions", "expected")
        .count()
    )
    # Deduplicate so that a rule matching several of a group's tokens is counted once.
    matches_df = (
        incident_groups_df.selectExpr("*", "explode_outer(mentions) AS token")
        .join(tokens_df, "token")
        .drop("token")
        .distinct()
    )
    match_counts_df = matches_df.groupBy("rule_id", "expected").agg(
        *to_columns("sum(count) AS count")
    )
    return (
        with_plan_summary(rules)
        .select("rule_id", "play")
        .join(match_counts_df, "rule_id", "left")
        .groupBy("rule_id", "play")
        .agg(
            *to_columns(
                "coalesce(sum(count), 0) AS fired",
                "coalesce(sum(count) FILTER (WHERE expected IS NOT NULL), 0) AS labelled",
                "coalesce(sum(count) FILTER (WHERE expected = play), 0) AS correct",
            )
        )
        .selectExpr("*", "try_divide(correct, labelled) AS precision")
    )


def token_coverage(rules: DataFrame, incidents: DataFrame) -> DataFrame:
    """For each token in ``rules``, count the rules that use it and the ``incidents`` that mention it.

    Of those incidents, ``uncovered`` counts the ones triage matched to no rule, and ``alone`` the ones that mention no
    other token. A token with no incidents is misspelt or obsolete, and one that never occurs alone adds no coverage.
    """
    tokens_df = rules.selectExpr(
        "status", f"explode({normalize_pattern_tokens('symptom_pattern')}) AS token"
    )
    rule_counts_df = tokens_df.groupBy("token").agg(
        *to_columns("count(*) AS rules", "count_if(status = 'approved') AS approved")
    )
    mentions_df = with_mentions(
        incidents, normalize_text("narrative"), tokens_df
    ).selectExpr(
        "status",
        "cardinality(mentions) = 1 AS is_alone",
        "explode_outer(mentions) AS token",
    )
    agg_exprs = (
        "count(*) AS incidents",
        "count_if(status = 'uncovered') AS uncovered",
        "count_if(is_alone) AS alone",
    )
    return rule_counts_df.join(
        mentions_df.groupBy("token").agg(*to_columns(*agg_exprs)), "token", "left"
    ).fillna(0)
