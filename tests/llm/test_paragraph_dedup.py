import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    split_lowercase_words,
    generate_text,
    shingles_of,
    reference_components,
    words_of,
)
from watchfloor.llm import queries
from watchfloor.llm.arrays import Ragged
from watchfloor.llm.minhash import Banding
from watchfloor.llm.paragraph_dedup import ParagraphRules, remove_duplicate_passages
from watchfloor.llm.words import text_shingles


def reference_paragraph_dedup(
    texts: list[str | None], min_words: int = 50
) -> list[list[str]]:
    """Return each text's remaining words after brute-force deduplication of paragraphs and word windows."""
    removed, seen, paragraphs = [set() for _ in texts], set(), []
    for doc_index, text in enumerate(texts):
        words, start = split_lowercase_words(text), 0
        for window_start in range(len(words) - min_words + 1):
            window = " ".join(words[window_start : window_start + min_words])
            if window in seen:
                removed[doc_index].update(range(window_start, window_start + min_words))
            seen.add(window)
        for line in (text or "").split("\n"):
            positions = range(start, start + len(words_of(line)))
            paragraphs += [(doc_index, positions, shingles_of(line))] * bool(positions)
            start = positions.stop
    matched = [set() for _ in texts]
    for index, label in enumerate(
        reference_components([shingles for _, _, shingles in paragraphs])
    ):
        if label != index:
            matched[paragraphs[index][0]].update(paragraphs[index][1])
    for removed_positions, positions in zip(removed, matched):
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            run = [pos for _, pos in group]
            removed_positions.update(run if len(run) >= min_words else ())
    return [
        [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        ]
        for text, removed_positions in zip(texts, removed)
    ]


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = ParagraphRules().banding()
    hashes = np.random.PCG64(1).random_raw((4_000, 80))
    subsets = hashes[:, :70], hashes[:, 10:], hashes[:, 62:]
    base_keys, similar_keys, dissimilar_keys = (
        banding.keys(Ragged.from_rows(subset)) for subset in subsets
    )
    assert banding.collision_chance(0.75) >= 0.995
    assert (base_keys == similar_keys).any(
        axis=1
    ).mean() > 0.99  # Jaccard similarity 60/80
    assert (base_keys == dissimilar_keys).any(
        axis=1
    ).mean() < 0.01  # Jaccard similarity 8/80


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot give a recall"):
        Banding.tuned(0.1, 0.999, 4)


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        "word " * 500,
        passage.replace(" ", "\n").upper(),
    ]
    texts += [
        f"{generate_text(seed, rng.randrange(30))} {passage} {generate_text(-seed, rng.randrange(30))}"
        for seed in range(90)
    ]
    texts += [
        f"own{seed} {short_passage} end{seed} {generate_text(seed + 100, 80)}"
        for seed in range(5)
    ]
    texts += [
        f"Title {seed}\n{replace_random_words(generate_text(seed % 3 + 200, 90), seed, rng.randrange(5))}\nend"
        for seed in range(90)
    ]
    texts += [
        f"{generate_text('inner', 70)}\nbetween\n{replace_random_words(generate_text('inner', 70), 1, 1)}"
    ]
    rng.shuffle(texts)
    rows_by_id = collect_by_doc_id(
        remove_duplicate_passages(documents(spark, texts), report="cut")
    )
    for doc_id, (text, expected) in enumerate(
        zip(texts, reference_paragraph_dedup(texts))
    ):
        row = rows_by_id[doc_id]
        assert words_of(row.text) == expected
        assert (row.cut.n_words, row.cut.n_removed_words) == (
            len(words_of(text)),
            len(words_of(text)) - len(expected),
        )
        assert (row.text == text) == (row.cut.n_spans == 0)


def test_paragraphs_link_iff_similar_and_in_same_lsh_bucket_of_any_size(spark):
    rules = ParagraphRules(min_words=60, recall=0.4, max_hashes=3)
    rng = random.Random(0)
    cluster_ids = [
        cluster_id
        for cluster_id, size in enumerate([300, *[4] * 40])
        for _ in range(size)
    ]
    texts = [
        replace_random_words(generate_text(cluster_id, 60), seed, rng.randint(1, 2))
        for seed, cluster_id in enumerate(cluster_ids)
    ]
    texts += [
        f"{generate_text(index // 2 + 100, 59)} own{index}" for index in range(200)
    ]
    band_keys = rules.banding().keys(text_shingles(5, pa.array(texts)))
    shingle_sets = list(map(shingles_of, texts))
    labels = reference_components(
        shingle_sets, meet=lambda a, b: (band_keys[a] == band_keys[b]).any()
    )
    assert (
        labels != reference_components(shingle_sets)
        and np.unique(band_keys, return_counts=True)[1].max() > 100
    )
    rows = sorted(remove_duplicate_passages(documents(spark, texts), rules).collect())
    assert [row.text == "" for row in rows] == [
        label != doc_index for doc_index, label in enumerate(labels)
    ]


def test_removes_short_near_duplicates_when_consecutive_run_reaches_min_words(spark):
    lines = [generate_text(f"line{n_words}", n_words) for n_words in (25, 48, 2, 21, 7)]
    first, second, boilerplate, third, short_line = lines
    cases = [
        ("\n".join(lines), None),
        (f"{first} a\n\n{second} b\n\n{boilerplate}\n\n{third}\n\n{short_line} c", ""),
        (
            f"own start\n{first} d\n{boilerplate}\n \n{third} e\nown end",
            "own start\nown end",
        ),  # 50-word run
        (f"{first} f\n{boilerplate}\n{third}", None),  # 49-word run
        (f"{first} g\nsomething new\n{second} h", None),
        (
            f"{generate_text('clean', 80)}\n{boilerplate}\n{generate_text('also clean', 30)}",
            None,
        ),
    ]
    rows = sorted(
        remove_duplicate_passages(
            documents(spark, [text for text, _ in cases])
        ).collect()
    )
    assert [row.text for row in rows] == [
        text if expected_text is None else expected_text
        for text, expected_text in cases
    ]


def test_deduplication_preserves_layout_and_columns_of_edge_case_rows(spark):
    passage = generate_text(0, 60)
    cases = [
        (0, passage, passage),
        (0, passage, passage),
        (1, f"a\n\n{passage}\n\nb", "a\n\nb"),
        (2, f"{generate_text(1, 30)} {passage}\nd", f"{generate_text(1, 30)}\nd"),
        (3, f"e\n{passage} {generate_text(2, 30)}", f"e\n{generate_text(2, 30)}"),
        (3, f" {passage}\ng\n{passage}\n", "g"),
        (None, passage, ""),
        (None, None, None),
    ]
    docs = spark.createDataFrame(
        cases, "doc_id bigint, text string, spans string"
    ).selectExpr("*", "1 AS cut")
    result_df = remove_duplicate_passages(docs)
    expected = [
        (doc_id, expected_text, expected_text, 1) for doc_id, _, expected_text in cases
    ]
    assert result_df.dtypes == docs.dtypes
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []


def test_deduplication_matches_reference_on_tiny_dataset(spark, tiny_tables):
    texts = [
        doc.text
        for doc in sorted(queries.read_table(spark, tiny_tables, "documents").collect())
    ]
    rows = sorted(queries.deduplicated_paragraphs(spark, tiny_tables).collect())
    assert [words_of(row.text) for row in rows] == reference_paragraph_dedup(texts)
    assert [row.has_repeats for row in rows] == [
        row.text != text for row, text in zip(rows, texts)
    ]
