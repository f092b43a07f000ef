"""Extend a live runbook with rules for unmatched incidents, and evaluate learned rules on a holdout set.

Relearning the whole runbook revokes every approval and blocks triage until the next review. An extension leaves existing
rules unchanged and reports how many incidents each new rule would recover or divert from other rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, when

from watchfloor.functions.sql import to_columns
from watchfloor.functions.text import find_tokens, extract_sequence_number
from watchfloor.plans.binding import with_plan_summary
from watchfloor.runbook import induction
from watchfloor.runbook.features import CASE_TEXT
from watchfloor.runbook.induction import InductionConfig
from watchfloor.runbook.job import RULE_AUTHOR, propose_additions
from watchfloor.session import scratch_tables
from watchfloor.sources.warehouse import Warehouse
from watchfloor.triage.matching import match_incidents, routing_changes
from watchfloor.vocabulary import NO_RULE, PLAYS


def unresolved_incidents(incidents: DataFrame) -> DataFrame:
    """Return new and uncovered incidents without the ground-truth label."""
    return incidents.where("status IN ('new', 'uncovered')").drop(
        "status", "scenario_label"
    )


def draft_additions(
    rules: DataFrame,
    investigations: DataFrame,
    incidents: DataFrame,
    config: InductionConfig = InductionConfig(),
) -> DataFrame:
    """Draft up to ``max_rules`` rules for the ``incidents`` that no approved rule matches, largest coverage gain first.

    Plays and tools are learned only from investigations that no approved rule matches either. Otherwise a new symptom
    would inherit the play of a known symptom it often co-occurs with. Ids continue the sequence in ``rules``. Previously
    drafted patterns are skipped, whether pending review or rejected.
    """

    def filter_unmatched(df: DataFrame) -> DataFrame:
        return match_incidents(df, rules).where(f"matched_rule_id = '{NO_RULE}'")

    with scratch_tables(rules.sparkSession) as materialize:
        uncovered = materialize(filter_unmatched(incidents.select("narrative")))
        cases = filter_unmatched(
            investigations.selectExpr(
                "summary", "detailed_notes", f"{CASE_TEXT} AS narrative"
            )
        )
        patterns = materialize(
            induction.aggregate_case_patterns(
                cases,
                uncovered,
                induction.build_symptom_vocabulary(uncovered, config.min_share),
            )
        )
        overall_support = induction.token_support(patterns)
        groups, _ = induction.select_token_groups(
            patterns, overall_support, lambda support: support.gaps, config.max_rules
        )

        groups_by_pattern = {
            induction.symptom_pattern(group): group for group in groups
        }
        is_duplicate = (col("created_by") == RULE_AUTHOR) & col("symptom_pattern").isin(
            list(groups_by_pattern)
        )
        max_rule_number, existing_patterns = rules.agg(
            expr(f"max({extract_sequence_number('rule_id', 'RB-')})"),
            collect_set(when(is_duplicate, col("symptom_pattern"))),
        ).first()
        new_groups = [
            group
            for pattern, group in groups_by_pattern.items()
            if pattern not in existing_patterns
        ]
        return induction.draft_rules(
            patterns, new_groups, int(max_rule_number or 0) + 1
        )


def extend_runbook(
    warehouse: Warehouse, config: InductionConfig = InductionConfig()
) -> DataFrame:
    """Propose rules from :func:`draft_additions` for unresolved incidents, leaving the queue and existing rules unchanged.

    Returns the new rules with the impact of approving them all: ``recovered`` counts the currently unmatched incidents
    each rule would match, and ``diverted`` counts those it would take from other rules.
    """
    rules = warehouse["runbook_rules"]
    unresolved = unresolved_incidents(warehouse["incidents"])
    new_rules = propose_additions(
        warehouse,
        draft_additions(rules, warehouse["investigations"], unresolved, config),
    )
    impact_aggs = to_columns(
        f"sum(incidents) FILTER (WHERE rule_now = '{NO_RULE}') AS recovered",
        f"sum(incidents) FILTER (WHERE rule_now <> '{NO_RULE}') AS diverted",
    )
    changes = routing_changes(
        unresolved, rules, rules.unionByName(_as_approved(new_rules))
    )
    impact_by_rule = changes.groupBy(col("rule_afterwards").alias("rule_id")).agg(
        *impact_aggs
    )
    return new_rules.join(impact_by_rule, "rule_id", "left").fillna(
        0, ["recovered", "diverted"]
    )


def evaluate_on_holdout(
    investigations: DataFrame,
    uncovered: DataFrame,
    config: InductionConfig = InductionConfig(),
    folds: int = 5,
) -> DataFrame:
    """Hold out about one in ``folds`` investigations, induce rules from the rest, and match the holdout set as triage would.

    A rule's ``confidence`` is measured on its training cases and ignores competing rules. This adds the number of holdout
    cases routed to it (``unseen``), how many of those used its play (``followed``), and the ratio (``unseen_confidence``).
    """
    is_holdout = f"coalesce(crc32(investigation_id) % {folds} = 0, false)"
    rules = _as_approved(
        induction.induce_rules(
            investigations.where(f"NOT {is_holdout}"), uncovered, config
        )
    )
    matches = match_incidents(
        investigations.where(is_holdout).selectExpr(f"{CASE_TEXT} AS narrative"), rules
    )
    match_counts = matches.groupBy(
        *to_columns(
            "matched_rule_id AS rule_id", f"{find_tokens('narrative', PLAYS)} AS taken"
        )
    ).count()
    holdout_aggs = to_columns(
        "coalesce(sum(count), 0) AS unseen",
        "sum(if(array_contains(taken, play), count, 0)) AS followed",
    )
    return (
        with_plan_summary(rules)
        .join(match_counts, "rule_id", "left")
        .groupBy("rule_id", "symptom_pattern", "play", "evidence_count", "confidence")
        .agg(*holdout_aggs)
        .selectExpr("*", "try_divide(followed, unseen) AS unseen_confidence")
    )


def _as_approved(rules: DataFrame) -> DataFrame:
    return rules.withColumn("status", lit("approved"))
