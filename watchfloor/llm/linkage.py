"""Connected components of similar sets, without comparing all pairs in a candidate bucket.

Sets that are already connected are not compared. A cluster of near-duplicates therefore costs a few comparisons per
member regardless of its size, and no edge between two components is missed. Templated texts share buckets without
being similar; a sketch of each set prunes those pairs before any shingles are joined.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, expr

from watchfloor.functions.sql import to_columns
from watchfloor.llm.batches import shuffle_partitions
from watchfloor.llm.scratch import Materializer
from watchfloor.operators.graph import connected_components
from watchfloor.operators.joins import lookup_join

# The number of pivots per bucket in the second pass, and the factor by which it grows in each later pass.
NUM_PIVOTS = 32

# Approximate number of members and of pivots per tile. Tiling spreads a bucket's comparisons across tasks.
TILE = 256

# A sketch splits the hash space into 2**_SKETCH_BITS ranges and stores one parity bit per range.
_SKETCH_BITS = 10
_SKETCH_WORDS = 2**_SKETCH_BITS // 64


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, evaluated in exact integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity is above 0 and at most 1, unlike {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether two sets with the given sizes and overlap meet the threshold."""
        return f"{overlap} * {self.numerator + self.denominator}L >= ({size} + {other_size}) * {self.numerator}L"


def filter_shared_shingles(sets: DataFrame) -> DataFrame:
    """Filter the distinct ``sets (set_id, size, shingles)`` to shingles that occur in multiple sets, rarest first."""
    postings = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(expr("count(*) AS holders"))
        .where("holders > 1")
    )
    return (
        lookup_join(postings, shingle_counts, ["shingle"], "inner")
        .groupBy("set_id", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shingles"
            )
        )
    )


def build_prefix_buckets(
    shared_shingles: DataFrame, threshold: Threshold, *within: str
) -> DataFrame:
    """Build prefix-filter buckets ``(bucket, set_id, size, reach)`` from the output of :func:`filter_shared_shingles`.

    Similar sets share at least one bucket: their rarest common shingle must leave enough more frequent shingles in each
    set to meet the threshold (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    ``reach`` counts those remaining shingles, including the bucket's own. Boilerplate sorts last, so it only groups sets
    that are mostly boilerplate. Rows that differ in the ``within`` columns never share a bucket.
    """
    min_overlap = f"(size * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator}"
    prefix = f"slice(shingles, 1, int(greatest(cardinality(shingles) - {min_overlap} + 1, 0)))"
    return shared_shingles.selectExpr(
        "*",
        "bigint(cardinality(shingles)) AS n_shared",
        f"posexplode({prefix}) AS (place, rare)",
    ).selectExpr(
        f"xxhash64({', '.join([*within, 'rare'])}) AS bucket",
        "set_id",
        "size",
        "n_shared - place AS reach",
    )


def link_buckets(
    buckets: DataFrame,
    shared_shingles: DataFrame,
    add_overlap: Callable[[DataFrame], DataFrame],
    threshold: Threshold,
    keep: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Connect similar sets that share a bucket in ``buckets (bucket, set_id, size, reach)``.

    ``shared_shingles`` is the output of :func:`filter_shared_shingles`. ``reach`` is an upper bound on the overlap a set
    can have through that bucket. ``add_overlap`` adds the exact ``overlap`` to pairs ``(a, b, a_size, b_size)``. Returns
    the verified edges as such pairs, and ``(set_id, component)`` for every set with an edge.

    The first pass compares each bucket's members with its hub. Each later pass samples pivots from outside
    a bucket's largest component, compares them with the members of other components, and removes them from the
    bucket. A bucket is finished when only one component remains in it.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = pairs.where(
            threshold.reached("least(a_reach, reach)", "a_size", "size")
        )
        distinct_pairs = candidates.selectExpr(
            "a", "set_id AS b", "a_size", "size AS b_size"
        ).distinct()
        return keep(
            add_overlap(distinct_pairs).where(
                threshold.reached("overlap", "a_size", "b_size")
            )
        )

    def label_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges, keep=keep).toDF("set_id", "component")

    hub_pairs = keep(_pair_with_hubs(buckets, threshold))
    edges = verify_pairs(hub_pairs)
    components = label_components(edges)
    members = hub_pairs.selectExpr("a AS bucket", "set_id", "size", "reach")
    n_pivots = NUM_PIVOTS
    while not members.isEmpty():
        mixed = keep(
            lookup_join(
                _sample_pivots(members, components, n_pivots),
                _build_parity_sketches(shared_shingles),
                ["set_id"],
                "inner",
            )
        )
        new_edges = verify_pairs(
            _build_pivot_pairs(mixed, n_pivots).where(
                threshold.reached(_overlap_upper_bound_sql(), "a_size", "size")
            )
        )
        if not new_edges.isEmpty():
            edges = edges.unionByName(new_edges)
            components = label_components(edges)
        members = mixed.where(f"NOT is_pivot AND outsiders > {n_pivots}").select(
            *members.columns
        )
        n_pivots *= NUM_PIVOTS
    return edges, components


def _pair_with_hubs(buckets: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair each member with its bucket's hub ``a``, merging buckets that have the same hub.

    The hub is the set with the smallest ``size - reach``. Among near-duplicates this is the most representative set,
    which is the hub of all their buckets and matches most of them. A member whose ``reach`` is too low even for the
    bucket's smallest set cannot match in that bucket and is dropped.
    """
    hub_expr = "min(struct(size - reach, set_id AS a, size AS a_size, reach AS a_reach)) AS hub"
    hubs = buckets.groupBy("bucket").agg(
        *to_columns(hub_expr, "min(size) AS least_size")
    )
    return (
        lookup_join(
            buckets, hubs.select("bucket", "least_size", "hub.*"), ["bucket"], "inner"
        )
        .where(f"set_id <> a AND {threshold.reached('reach', 'size', 'least_size')}")
        .groupBy("a", "a_size", "set_id", "size")
        .agg(*to_columns("max(a_reach) AS a_reach", "max(reach) AS reach"))
    )


def _sample_pivots(
    members: DataFrame, components: DataFrame, n_pivots: int
) -> DataFrame:
    """Return the members of multi-component buckets with an ``is_pivot`` flag. About ``n_pivots`` members outside each
    bucket's largest component are flagged, or all of them if there are fewer."""
    labelled = lookup_join(members, components, ["set_id"]).withColumn(
        "component", coalesce("component", "set_id")
    )
    mixed_buckets = (
        labelled.groupBy("bucket", "component")
        .agg(expr("count(*) AS n"))
        .groupBy("bucket")
        .agg(
            *to_columns(
                "max(struct(n, component)).component AS largest",
                "sum(n) - max(n) AS outsiders",
                "sum(n) AS n",
            )
        )
        .where("outsiders > 0")
    )
    return lookup_join(labelled, mixed_buckets, ["bucket"], "inner").selectExpr(
        "*",
        f"component <> largest AND pmod(xxhash64(set_id, {n_pivots}), outsiders) < {n_pivots} AS is_pivot",
    )


def _build_pivot_pairs(mixed: DataFrame, n_pivots: int) -> DataFrame:
    """Pair each pivot ``a`` with the members of other components in its bucket."""
    tile_counts = {
        "member_tile": f"ceil(n / {TILE})",
        "pivot_tile": f"ceil(least(outsiders, {n_pivots}) / {TILE})",
    }

    def assign_tiles(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"1 + pmod(hash(set_id), {tile_counts[hashed_col]}) AS {hashed_col}",
            f"explode(sequence(1L, {tile_counts[exploded_col]})) AS {exploded_col}",
        )

    pivot_columns = (
        f"{name} AS a_{name}"
        for name in ("size", "reach", "component", "n_shared", "parities")
    )
    pivots = assign_tiles(mixed.where("is_pivot"), *reversed(tile_counts)).selectExpr(
        "bucket", *tile_counts, "set_id AS a", *pivot_columns
    )
    # Tiles are small but CPU-intensive, so adaptive query execution must not coalesce these partitions.
    members = assign_tiles(mixed, *tile_counts).repartition(
        shuffle_partitions(mixed), "bucket", *tile_counts
    )
    return members.join(pivots, ["bucket", *tile_counts]).where(
        "component <> a_component AND (NOT is_pivot OR a < set_id)"
    )


def _build_parity_sketches(shared_shingles: DataFrame) -> DataFrame:
    """Return each set's shared shingle count and ``parities``, a bitmap of the count's parity in each hash range."""

    @arrow_udf("array<bigint>")
    def compute_parities(sets: pa.Array) -> pa.Array:
        bit_indices = sets.flatten().to_numpy().view(np.uint64) >> (64 - _SKETCH_BITS)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * _SKETCH_WORDS
        word_indices = np.repeat(offsets[:-1], sets.value_lengths().to_numpy()) + (
            bit_indices >> 6
        ).astype(np.int32)
        words = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(words, word_indices, np.uint64(1) << (bit_indices & 63))
        return pa.ListArray.from_arrays(offsets, words.view(np.int64))

    return shared_shingles.select(
        "set_id",
        array_size("shingles").alias("n_shared"),
        compute_parities("shingles").alias("parities"),
    )


def _overlap_upper_bound_sql() -> str:
    """Return SQL for an upper bound on the overlap of a pivot and a member. Each differing parity bit implies a shingle
    in only one set (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins", 2020).
    """
    hamming_distance = " + ".join(
        f"bit_count(a_parities[{word}] ^ parities[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    return f"((a_n_shared + n_shared - ({hamming_distance})) DIV 2)"
