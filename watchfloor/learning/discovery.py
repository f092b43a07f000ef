"""Discover threat scenarios by unsupervised clustering of past investigations.

An investigation's profile has one bit per known symptom, step and play. k-means runs on the distinct profiles,
weighted by investigation count, so the source text is scanned once rather than on every iteration.
Spark ML's k-means is not used because its centroid initialization ignores weights: larger datasets have more
rare profiles, making it more likely to merge two real scenarios and assign a centroid to noise.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, bit_count, col, expr, posexplode, transform

from watchfloor.functions.sql import (
    with_columns_evaluated_once,
    nested_literal,
    to_columns,
)
from watchfloor.operators.joins import lookup_join
from watchfloor.runbook.features import FEATURE_VOCABULARIES
from watchfloor.session import checkpoint, stage

MIN_CLUSTERS, MAX_CLUSTERS = 6, 10

# Beyond MIN_CLUSTERS, each additional cluster must reduce the remaining squared distance by this fraction.
MIN_GAIN = 0.1

# Number of candidate profiles sampled per seed. The one that minimizes the total cost is selected.
SEED_TRIALS = 24

MAX_ITERATIONS = 10

# Observed symptoms are more indicative of the scenario than the analyst's steps and actions.
FEATURE_WEIGHTS = {
    "symptoms": 1.0,
    "investigative_steps": 0.25,
    "containment_actions": 0.5,
}

_TOKENS = [
    (feature, token)
    for feature, tokens in FEATURE_VOCABULARIES.items()
    for token in tokens
]

# Stop iterating once no centroid coordinate changes by more than this.
_CONVERGENCE_TOLERANCE = 0.02


def discover_scenarios(features: DataFrame) -> DataFrame:
    """Cluster investigations with at least one symptom, returning ``(investigation_id, profile, cluster_id)``."""
    bitmask_expr = " + ".join(
        f"if(array_contains({feature}, '{token}'), {1 << bit}, 0)"
        for bit, (feature, token) in enumerate(_TOKENS)
    )
    cases = stage(
        features.selectExpr(
            "investigation_id",
            f"{bitmask_expr} AS profile",
            "size(symptoms) > 0 AS symptomatic",
        )
    )
    cases = cases.where("symptomatic").drop("symptomatic")
    coords = ", ".join(
        f"getbit(profile, {bit}) * {FEATURE_WEIGHTS[name]}D"
        for bit, (name, _) in enumerate(_TOKENS)
    )
    profiles = checkpoint(
        cases.groupBy("profile").agg(
            *to_columns("count(*) AS cases", f"array({coords}) AS point")
        )
    )

    seeds, centroids = _seeds(profiles)
    means = ", ".join(
        f"sum(point[{axis}] * cases) / sum(cases)" for axis in range(len(_TOKENS))
    )
    for _ in range(MAX_ITERATIONS):
        clusters = (
            _assign_clusters(profiles, seeds, centroids)
            .groupBy("cluster_id")
            .agg(expr(f"array({means}) AS centre"))
        )
        previous_centroids = centroids
        centroids = [cluster.centre for cluster in sorted(clusters.collect())]
        if np.allclose(
            previous_centroids, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            break
    return lookup_join(
        cases,
        _assign_clusters(profiles, seeds, centroids).select("profile", "cluster_id"),
        ["profile"],
    )


def describe_clusters(clustered_df: DataFrame, max_tokens: int = 3) -> DataFrame:
    """Return each cluster's size and its most frequent symptoms and plays."""

    def get_top_tokens(target_feature: str) -> str:
        counts = ", ".join(
            f"struct(-sum(getbit(profile, {bit})) AS rarity, '{token}' AS token)"
            for bit, (feature, token) in enumerate(_TOKENS)
            if feature == target_feature
        )
        return f"slice(filter(sort_array(array({counts})), entry -> entry.rarity < 0).token, 1, {max_tokens})"

    top_token_exprs = (
        f"{get_top_tokens('symptoms')} AS symptoms",
        f"{get_top_tokens('containment_actions')} AS plays",
    )
    return clustered_df.groupBy("cluster_id").agg(
        *to_columns("count(*) AS size", *top_token_exprs)
    )


def _seeds(profiles: DataFrame) -> tuple[list[int], list[list[float]]]:
    """Select seed profiles and initial centroids using weighted greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Profiles are sampled with probability proportional to case count times squared distance to the nearest seed.
    """
    seed_rows, cost = [], float("inf")
    while len(seed_rows) < MAX_CLUSTERS:
        seeds = [row.profile for row in seed_rows]
        distances_df = profiles.withColumn(
            "nearest", array_min(_squared_distances(seeds))
        )
        uniform = f"(pmod(xxhash64(profile, {len(seeds)}), {2**52}) + 1) / {2**52}"
        sampling_key = expr(f"-ln({uniform}) / (cases * coalesce(nearest, 1))")
        candidates = (
            distances_df.where("nearest IS DISTINCT FROM 0")
            .orderBy(sampling_key, "profile")
            .take(SEED_TRIALS)
        )
        if not candidates:
            break
        trials_df = distances_df.select(
            "*",
            posexplode(_squared_distances([row.profile for row in candidates])).alias(
                "trial", "gap"
            ),
        )
        costs = trials_df.groupBy("trial").agg(
            expr("sum(cases * least(nearest, gap)) AS cost")
        )
        best_cost, best_index = min(costs.select("cost", "trial").collect())
        if len(seed_rows) >= MIN_CLUSTERS and best_cost > (1 - MIN_GAIN) * cost:
            break
        seed_rows, cost = [*seed_rows, candidates[best_index]], best_cost
    return [row.profile for row in seed_rows], [row.point for row in seed_rows]


def _squared_distances(other_profiles: list[int]) -> Column:
    """Return the weighted squared distance from the row's profile to each of ``other_profiles``."""
    masks = {
        name: sum(
            1 << bit for bit, (feature, _) in enumerate(_TOKENS) if feature == name
        )
        for name in FEATURE_WEIGHTS
    }

    def squared_distance(other_profile: Column) -> Column:
        diff_bits = col("profile").bitwiseXOR(other_profile)
        return sum(
            bit_count(diff_bits.bitwiseAND(mask)) * FEATURE_WEIGHTS[name] ** 2
            for name, mask in masks.items()
        )

    return transform(nested_literal(other_profiles, "array<int>"), squared_distance)


def _assign_clusters(
    profiles: DataFrame, seeds: list[int], centroids: list[list[float]]
) -> DataFrame:
    """Assign each profile to its nearest centroid. Seeds are pinned to their own clusters to prevent empty clusters."""
    distance = "aggregate(zip_with(point, centre, (x, y) -> (x - y) * (x - y)), 0D, (total, part) -> total + part)"
    model_cols = {
        "_seeds": nested_literal(seeds, "array<int>"),
        "_centres": nested_literal(centroids, "array<array<double>>"),
    }
    distances_df = with_columns_evaluated_once(
        profiles.withColumns(model_cols),
        _distances=f"transform(_centres, centre -> {distance})",
    )
    position = "coalesce(nullif(array_position(_seeds, profile), 0), array_position(_distances, array_min(_distances)))"
    return distances_df.selectExpr(
        *profiles.columns, f"int({position}) - 1 AS cluster_id"
    )
