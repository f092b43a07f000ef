import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    shingles_of,
    reference_components,
)
from tests.support import assert_matches_sql
from watchfloor.llm import duckdb_sql, jaccard, linkage, queries
from watchfloor.llm.jaccard import (
    split_into_segments,
    drop_near_duplicates,
    jaccard_join,
    sum_partial_overlaps,
)
from watchfloor.llm.linkage import NUM_PIVOTS, Threshold, link_buckets
from watchfloor.session import stage


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def mixed_corpus() -> list[str]:
    rng = random.Random(0)
    boilerplate = generate_text("boilerplate", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "école",
        "ÉCOLE",
        generate_text("long", 30_000),
        generate_text("long", 24_000),
    ]
    texts += [
        numbered_words(0, 8),
        numbered_words(0, 7),
    ]  # 3 of 4 shingles shared: exactly at the threshold
    texts += [
        numbered_words(0, 104, "v"),
        numbered_words(0, 78, "v"),
    ]  # 74 of 100 shared: just below the threshold
    texts += [numbered_words(10 * step, 10 * step + 100, "chain") for step in range(30)]
    texts += [
        replace_random_words(generate_text("family", 120), seed, rng.randrange(7))
        for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randrange(25))}" for seed in range(80)
    ]
    texts += [
        " ".join(
            generate_text(seed, 25) for seed in sorted(rng.sample("abcdefghijklmn", 9))
        )
        for _ in range(150)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "width", "fragments"), [(75, 5, 8), (50, 3, 1)])
def test_components_match_all_pairs_comparison(spark, percent, width, fragments):
    texts = mixed_corpus()
    shingle_sets = [shingles_of(text, width) for text in texts]
    result = jaccard_join(documents(spark, texts), percent / 100, width, fragments)
    rows = sorted(result.documents.collect())
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert [row.component_id for row in rows] == reference_components(
        shingle_sets, percent
    )

    sets_by_id = {row.set_id: shingle_sets[row.doc_id] for row in rows}
    assert all(
        link.overlap == len(sets_by_id[link.a] & sets_by_id[link.b])
        for link in result.links.collect()
    )


def test_large_near_duplicate_cluster_avoids_quadratic_pairs(spark):
    texts = [
        replace_random_words(generate_text("hot", 150), seed, 1)
        for seed in range(1_500)
    ] + [generate_text("hot", 150)] * 1_500
    result = jaccard_join(documents(spark, texts))
    assert result.documents.select(
        "component_id", "component_size"
    ).distinct().collect() == [(0, 3_000)]
    assert result.links.count() < 5 * 1_500


def test_sketches_prune_candidate_pairs_for_templated_texts(spark, monkeypatch):
    rng, pair_counts = random.Random(0), []
    texts = [
        " ".join(generate_text(f"{slot}/{rng.randrange(4)}", 20) for slot in range(12))
        for _ in range(600)
    ]

    def sum_overlaps_spy(segments, pairs):
        pair_counts.append(pairs.count())
        return sum_partial_overlaps(segments, pairs)

    monkeypatch.setattr(jaccard, "sum_partial_overlaps", sum_overlaps_spy)
    rows = sorted(jaccard_join(documents(spark, texts)).documents.collect())
    assert [row.component_id for row in rows] == reference_components(
        list(map(shingles_of, texts))
    )
    hub_pair_count, *pivot_pair_counts = pair_counts
    assert hub_pair_count < 20 * len(texts) and sum(pivot_pair_counts) < len(
        texts
    ), pair_counts


@pytest.mark.parametrize("tile", [linkage.TILE, 10])
def test_later_passes_find_links_missed_by_initial_pivots(spark, monkeypatch, tile):
    monkeypatch.setattr(linkage, "TILE", tile)
    size = 3 * NUM_PIVOTS
    bucket_df = spark.range(size).selectExpr(
        "0L AS bucket", "id AS set_id", "4L AS size", "4L AS reach"
    )

    def compute_overlaps(pairs):
        return pairs.selectExpr("*", f"if(a + b = {size}, 4L, 0L) AS overlap")

    identical_sets_df = bucket_df.selectExpr("set_id", "sequence(1L, 4L) AS shingles")
    links, components = link_buckets(
        bucket_df, identical_sets_df, compute_overlaps, Threshold.of(0.75), stage
    )
    assert sorted(min(link.a, link.b) for link in links.collect()) == list(
        range(1, size // 2)
    )
    assert components.select("component").distinct().count() == size // 2 - 1


def test_sums_partial_overlaps_across_fragments(spark):
    min_int64, max_int64 = -(2**63), 2**63 - 1
    sets_df = spark.createDataFrame(
        [(1, [min_int64, -1, 0, 5, max_int64]), (2, [min_int64, 5, 6, max_int64])],
        ["set_id", "shingles"],
    )
    segments = split_into_segments(sets_df, 4)
    assert [row.segment for row in sorted(segments.where("set_id = 1").collect())] == [
        [0, 5],
        [max_int64],
        [min_int64],
        [-1],
    ]
    assert sum_partial_overlaps(
        segments, spark.sql("SELECT 1L AS a, 2L AS b")
    ).collect() == [(1, 2, 3)]


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_a),
        (None, text_c),
        (9, replace_random_words(text_b, 0, 1)),
    ]
    rows += [(1, None), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    colliding_columns_df = docs.selectExpr(
        "*", "7 AS doc_order", "7 AS document", "7 AS is_first", "7 AS `dotted.name`"
    )
    deduplicated_df = drop_near_duplicates(colliding_columns_df)
    expected = [(5, text_a), (5, text_b), (None, text_c), (1, None), (2, None), (3, "")]
    assert deduplicated_df.dtypes == colliding_columns_df.dtypes
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        ((*row, 7, 7, 7, 7) for row in expected), key=repr
    )


def test_deduplication_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0, 1.5])
def test_rejects_out_of_range_similarity_threshold(similarity):
    with pytest.raises(ValueError, match="similarity"):
        Threshold.of(similarity)


def test_sample_document_components_match_duckdb(spark, sample_tables):
    result_df = queries.near_duplicate_components(spark, sample_tables)
    assert_matches_sql(result_df, duckdb_sql.NEAR_DUPLICATE_COMPONENTS, sample_tables)
