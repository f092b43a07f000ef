"""Audits of column masking, referential integrity and stored risk bands."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from watchfloor.analytics.relations import RELATIONS
from watchfloor.functions.measures import clamped_score, risk_band
from watchfloor.functions.sql import to_columns
from watchfloor.sources.schemas import Tables


def compare_caller_results(
    member_df: DataFrame,
    outsider_df: DataFrame,
    join_key: str,
    probes: Mapping[str, str],
) -> DataFrame:
    """Compare a query's results for a privileged member and an unprivileged outsider, column by column.

    ``probes`` maps each compared column to a filter predicate. Predicates run on the values visible to each
    caller, so matches for the outsider on a masked column would mean that the value can be inferred.
    """

    def pack_into_struct(df: DataFrame, alias: str) -> DataFrame:
        fields = ", ".join(
            f"{column}, {predicate} AS {column}_hit"
            for column, predicate in probes.items()
        )
        return df.selectExpr(join_key, f"struct({fields}) AS {alias}")

    stats_exprs = ", ".join(
        f"""struct('{column}' AS column_name, count(*) AS cells,
                   count_if(member.{column} IS DISTINCT FROM outsider.{column}) AS differing,
                   count_if(member.{column}_hit) AS member_hits, count_if(outsider.{column}_hit) AS outsider_hits)"""
        for column in probes
    )
    joined_df = pack_into_struct(member_df, "member").join(
        pack_into_struct(outsider_df, "outsider"), join_key, "full"
    )
    return joined_df.selectExpr(f"inline(array({stats_exprs}))")


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Report null keys, orphan rows, matched rows and maximum fan-out for each many-to-one relation.

    Child rows are aggregated by key before joining to the parent table, so the join has one row per key.
    """
    reports = []
    for child_table in sorted(RELATIONS.keys() - {"campaigns"}):
        relation = RELATIONS[child_table]
        child_counts = (
            tables[child_table]
            .selectExpr(f"{relation.column} AS key")
            .groupBy("key")
            .count()
        )
        parent_keys = tables[relation.parent].selectExpr(
            f"{relation.parent_key} AS key", "true AS has_parent"
        )
        reports.append(
            _aggregate_relation_stats(
                child_table, child_counts.join(parent_keys, "key", "left")
            )
        )
    # The actor record is embedded in each campaign, so this relation needs no join.
    campaigns = tables["campaigns"].selectExpr(
        "actor_id AS key", "actor IS NOT NULL AS has_parent"
    )
    reports.append(
        _aggregate_relation_stats(
            "campaigns", campaigns.groupBy("key", "has_parent").count()
        )
    )
    return reduce(DataFrame.unionByName, reports)


def _aggregate_relation_stats(child_table: str, key_counts: DataFrame) -> DataFrame:
    is_matched = "key IS NOT NULL AND has_parent"
    return key_counts.agg(
        *to_columns(
            f"'{child_table}' AS child_table",
            "coalesce(sum(count), 0) AS child_rows",
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_keys",
            "coalesce(sum(count) FILTER (WHERE key IS NOT NULL AND has_parent IS NOT TRUE), 0) AS orphan_rows",
            f"coalesce(sum(count) FILTER (WHERE {is_matched}), 0) AS matched_rows",
            f"coalesce(max(count) FILTER (WHERE {is_matched}), 0) AS max_children",
        )
    )


def audit_risk_bands(scores: DataFrame) -> DataFrame:
    """Clamp each score, recompute its risk band and check it against the stored band."""
    distinct_df = scores.selectExpr(
        "score_id", f"{clamped_score('risk_score')} AS clamped_score", "risk_band"
    ).distinct()
    return distinct_df.selectExpr(
        "score_id",
        "clamped_score",
        f"{risk_band('clamped_score')} AS computed_band",
        "risk_band AS stored_band",
        "computed_band <=> risk_band AS agrees",
    )
