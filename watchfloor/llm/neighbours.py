"""Nearest-neighbour search by inner product, with one vantage-point tree per norm band in each shard of vectors.

The trees are not shuffled during a search. Each size-bounded block of queries is broadcast and searched in waves that
cover increasing numbers of shards. A query's k-th best score carries over between trees and waves as a pruning
threshold, so pruning improves as the search proceeds and only the few vectors that beat it are shuffled. Rows are
hash-partitioned into shards by id, so every wave is an unbiased sample and duplicate vectors do not cause skew.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.sql import create_literal_df
from watchfloor.llm.batches import broadcast, map_groups
from watchfloor.llm.scratch import Materializer, scratch_tables
from watchfloor.llm.vantage_tree import TreeSearch, VantageTree, group_by_norm
from watchfloor.session import defaults, stage

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Target number of vector components per shard and per query block.
SHARD_VALUES = 2**19
BLOCK_VALUES = 2**21

# Factor by which the total number of searched shards grows with each wave.
WAVE_GROWTH = 16

# Each tree takes megabytes, and by default Parquet buffers 100 rows before it first checks the row group size.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# The dtype of each tree array. Each array is stored as a binary column.
_TREE_ARRAY_DTYPES = {
    "ids": "i8",
    "vectors": "f8",
    "rows": "i8",
    "vantages": "f8",
    "shells": "f8",
}


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return valid ``(vec_id, embedding)`` rows, deduplicated by id by keeping the lexicographically smallest vector.

    A row is dropped if its id is null, or if its vector is null, zero or has a null or non-finite component.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    df: DataFrame, leaf_size: int = 128, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Index the valid vectors in ``df`` (see :func:`get_valid_vectors`) as a table of trees that can be stored as Parquet.

    Vectors of different dimensions get separate trees and are never compared.
    """
    schema = ", ".join(
        [
            "shard int",
            "dimensions int",
            *(f"{name} binary" for name in _TREE_ARRAY_DTYPES),
        ]
    )
    sharded, _ = _partition_vectors(df, "shard", shard_values)
    with defaults(df.sparkSession, _LARGE_ROW_WRITE_OPTIONS):
        return stage(
            map_groups(sharded, "shard", partial(_build_trees, leaf_size), schema)
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` indexed vectors by inner product for each query, as ``(query_id, rank, vec_id, score)``.

    Queries are filtered by :func:`get_valid_vectors` and never match the vector with their own id. Scores are exact
    doubles, and ties go to the smaller id. A query with fewer than ``k`` candidates returns all of them, possibly none.
    A ``relaxation`` of 1 gives an exact search. A larger value prunes more, but may miss a neighbour that is nearer
    than the last one returned by less than that factor.
    """
    if relaxation < 1:
        raise ValueError(f"the relaxation is at least 1, unlike {relaxation}")
    partitioned_queries, n_blocks = _partition_vectors(queries, "block", block_values)
    n_shards = index.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
    with scratch_tables(index.sparkSession) as materialize:
        stored_queries = materialize(
            partitioned_queries.repartition("block").sortWithinPartitions("block")
        )
        blocks = (
            stored_queries.where(f"block = {block_id}") for block_id in range(n_blocks)
        )
        block_results = [
            _search_in_waves(index, n_shards, block, k, relaxation, materialize)
            for block in blocks
        ]
        return stage(reduce(DataFrame.union, block_results))


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact`` that are also in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _partition_vectors(
    df: DataFrame, partition_col: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Assign valid vectors to hash partitions of about ``values_per_partition`` components each. Return the vectors
    and the partition count."""
    n_values = (
        df.where("embedding IS NOT NULL")
        .selectExpr("coalesce(sum(size(embedding)), 0)")
        .first()[0]
    )
    n_partitions = max(1, math.ceil(n_values / values_per_partition))
    return (
        get_valid_vectors(df).selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}"
        ),
        n_partitions,
    )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the ids and vector matrix of each group."""
    embeddings = table["embedding"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    dims = embeddings.value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims).tolist():
        values = embeddings.filter(dims == dim).flatten().to_numpy()
        groups[dim] = ids[dims == dim], values.astype(np.float64).reshape(-1, dim)
    return groups


def _build_trees(leaf_size: int, shard: pa.Table) -> pa.Table:
    trees = [
        VantageTree.build(ids[band], vectors[band], leaf_size)
        for ids, vectors in _group_by_dimension(shard).values()
        for band in group_by_norm(vectors)
    ]
    dimensions = pa.array([tree.vectors.shape[1] for tree in trees], pa.int32())
    arrays = {
        name: [getattr(tree, name).tobytes() for tree in trees]
        for name in _TREE_ARRAY_DTYPES
    }
    return pa.table(
        {"shard": shard["shard"][: len(trees)], "dimensions": dimensions, **arrays}
    )


def _read_tree(row: dict) -> VantageTree:
    ids, vectors, rows, vantages, shells = (
        np.frombuffer(row[name], dtype) for name, dtype in _TREE_ARRAY_DTYPES.items()
    )
    dim = row["dimensions"]
    return VantageTree(
        ids,
        vectors.reshape(-1, dim),
        rows.reshape(-1, 2),
        vantages.reshape(-1, dim + 1),
        shells.reshape(-1, 2),
    )


def _search_in_waves(
    index: DataFrame,
    n_shards: int,
    block: DataFrame,
    k: int,
    relaxation: float,
    materialize: Materializer,
) -> DataFrame:
    spark, start_shard = index.sparkSession, 0
    queries, top_k = broadcast(
        spark, _group_by_dimension(block.toArrow())
    ), create_literal_df(spark, [], NEIGHBOURS_SCHEMA)
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    while start_shard < n_shards:
        end_shard = WAVE_GROWTH * max(start_shard, 1)
        thresholds = {
            row.query_id: (row.score, row.vec_id)
            for row in top_k.where(f"rank = {k}").collect()
        }
        candidates = index.where(
            f"shard >= {start_shard} AND shard < {end_shard}"
        ).mapInArrow(
            partial(_search_tree_batches, queries, thresholds, k, relaxation),
            top_k.drop("rank").schema,
        )
        ranked = candidates.union(top_k.drop("rank")).selectExpr(
            "query_id", rank_expr, "vec_id", "score"
        )
        top_k, start_shard = materialize(ranked.where(f"rank <= {k}")), end_shard
    queries.destroy()
    return top_k


def _search_tree_batches(
    block: Broadcast,
    bars: dict[int, tuple[float, int]],
    k: int,
    relaxation: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a task's trees and yield each query's top ``k`` matches that beat its pruning threshold.

    ``bars`` maps each query id to that threshold: the ``(score, vec_id)`` of its ``k``-th result from earlier waves.
    """
    thresholds, top_k = {}, {}
    for dim, (query_ids, _) in block.value.items():
        threshold_columns = zip(
            *(bars.get(query_id, (-np.inf, 0)) for query_id in query_ids.tolist())
        )
        thresholds[dim] = [np.array(column)[:, None] for column in threshold_columns]
        top_k[dim] = [column.repeat(k, axis=1) for column in thresholds[dim]]
    for row in (
        row
        for batch in batches
        for row in batch.to_pylist()
        if row["dimensions"] in top_k
    ):
        TreeSearch(
            _read_tree(row),
            *block.value[row["dimensions"]],
            k,
            top_k[row["dimensions"]],
        ).run(relaxation)
    for dim, (scores, ids) in top_k.items():
        updated = np.nonzero(
            (scores != thresholds[dim][0]) | (ids != thresholds[dim][1])
        )
        yield pa.record_batch(
            {
                "query_id": block.value[dim][0][updated[0]],
                "vec_id": ids[updated],
                "score": scores[updated],
            }
        )
