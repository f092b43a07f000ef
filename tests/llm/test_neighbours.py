import numpy as np
import pytest

from tests.support import stage_counters
from watchfloor.llm import queries
from watchfloor.llm.neighbours import (
    NEIGHBOURS_SCHEMA,
    build_index,
    recall,
    search_index,
)
from watchfloor.llm.vantage_tree import TreeSearch, VantageTree


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


def make_clustered_vectors(n_vectors: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, dimensions))[rng.integers(30, size=n_vectors)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("shard_values", [2_000, 30], ids=["one wave", "three waves"])
def test_search_without_relaxation_is_exact_with_varied_norms_and_ties(
    spark, shard_values
):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(1_500, 6) * rng.lognormal(0, 0.5, (1_500, 1))
    vectors[::3] = 2 * vectors[1]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = search_index(
        build_index(embeddings_df, 8, shard_values),
        embeddings_df.where("vec_id % 10 = 0"),
        7,
        1,
        400,
    )
    assert sorted(result_df.collect()) == brute_force_neighbours(
        vectors, range(0, 1_500, 10), 7
    )


def test_index_is_not_shuffled_across_query_blocks(spark):
    vectors = make_clustered_vectors(6_000, 32)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, shard_values=5_000)
    query_df = embeddings_df.where("vec_id % 100 = 0")
    results = []
    shuffle_bytes = stage_counters(
        spark,
        lambda: results.append(search_index(index, query_df, 10, 1.25, 700)),
        "internal.metrics.shuffle.write.bytesWritten",
    )
    assert sum(shuffle_bytes) < vectors.nbytes / 8
    assert (
        recall(
            results[0],
            spark.createDataFrame(
                brute_force_neighbours(vectors, range(0, 6_000, 100), 10),
                NEIGHBOURS_SCHEMA,
            ),
        )
        >= 0.95
    )


def test_relaxation_trades_recall_for_fewer_comparisons():
    vectors = make_clustered_vectors(8_000, 16)
    ids = np.arange(8_000)
    tree = VantageTree.build(ids, vectors, 16)
    exact, relaxed, very_relaxed = (
        TreeSearch(tree, ids[:100], vectors[:100], 10).run(factor)
        for factor in (1, 2, 50)
    )
    assert exact.ids.ravel().tolist() == [
        row[2] for row in brute_force_neighbours(vectors, range(100), 10)
    ]
    assert (
        100 * 8_000 / 2
        > exact.n_compared
        > relaxed.n_compared
        > very_relaxed.n_compared
    )

    def mean_recall(result):
        return np.mean(
            [
                np.isin(true_ids, result_ids).mean()
                for true_ids, result_ids in zip(exact.ids, result.ids)
            ]
        )

    assert mean_recall(relaxed) > 0.9 > mean_recall(very_relaxed)


@pytest.mark.parametrize(
    "scales",
    [[5], [5, 10, 30, 100], np.geomspace(0.01, 100, 2_000)],
    ids=["one", "few", "all"],
)
def test_recall_stays_high_with_large_norm_vectors(spark, tmp_path, scales):
    vectors = np.random.default_rng(2).normal(size=(2_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[: len(scales)] *= np.array(scales)[:, None]
    make_embeddings_df(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    exact_df = spark.createDataFrame(
        brute_force_neighbours(vectors, range(0, len(vectors), 20), 20),
        NEIGHBOURS_SCHEMA,
    )
    assert recall(queries.nearest_neighbours(spark, str(tmp_path)), exact_df) >= 0.95


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 2.0]), (2, [-1.0, 2.0]), (2, [5.0, 5.0])]
    valid_rows += [(3, [1.0]), (4, [2.0]), (5, [1.0, 1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 6), (None, [9.0, 9.0])]
    ).selectExpr("*", "7 AS shard")
    expected = [(1, 1, 2, -1.0), (2, 1, 1, -1.0), (3, 1, 4, 2.0), (4, 1, 3, 2.0)]
    assert (
        sorted(search_index(build_index(embeddings_df), embeddings_df, 20).collect())
        == expected
    )
    assert (
        search_index(build_index(embeddings_df.limit(0)), embeddings_df, 20).collect()
        == []
    )
    assert (
        search_index(build_index(embeddings_df), embeddings_df.limit(0), 20).collect()
        == []
    )


def test_rejects_relaxation_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        search_index(
            make_embeddings_df(spark, []), make_embeddings_df(spark, []), 1, 0.5
        )


def test_recall_is_fraction_of_true_neighbours_retrieved(spark):
    exact_df = spark.createDataFrame(
        [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (2, 1, 3, 0.0), (2, 2, 4, 0.0)],
        NEIGHBOURS_SCHEMA,
    )
    assert recall(exact_df.where("vec_id <> 4"), exact_df) == 0.75


def test_recall_on_sample_embeddings(spark, sample_tables):
    rows = sorted(queries.read_table(spark, sample_tables, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    exact_df = spark.createDataFrame(
        brute_force_neighbours(vectors, range(0, len(vectors), 20), 20),
        NEIGHBOURS_SCHEMA,
    )
    result_df = queries.nearest_neighbours(spark, sample_tables)
    assert result_df.dtypes == exact_df.dtypes and result_df.count() == exact_df.count()
    assert recall(result_df, exact_df) >= 0.95
