import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_periodic_runs,
    remove_periodic_runs,
    words_of,
)
from watchfloor.llm.periodic_runs import (
    PeriodicRun,
    RunRules,
    collapse_runs,
    find_periodic_runs,
    scan_diagonals,
)

# Recursive repeats over a three-symbol alphabet, to produce nested, overlapping and adjacent runs.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=3),
    lambda children: st.tuples(
        st.lists(children, min_size=1, max_size=3), st.integers(1, 6)
    ).map(
        lambda parts_and_count: (sum(parts_and_count[0], []) * parts_and_count[1])[:300]
    ),
    max_leaves=8,
)


def scan_runs(words, rules=RunRules()):
    return list(scan_diagonals(np.array(words, np.int32), rules))


@given(st.lists(NESTED_REPEATS, max_size=3), st.integers(1, 12), st.integers(3, 6))
def test_scan_matches_brute_force(parts, min_words, min_repeats):
    words = sum(parts, [])
    assert sorted(
        scan_runs(words, RunRules(min_words, min_repeats))
    ) == reference_periodic_runs(words, min_words, min_repeats)


@pytest.mark.parametrize("min_repeats", [3, 4, 5])
def test_finds_minimum_length_run_for_every_period_and_offset(min_repeats):
    rules = RunRules(1, min_repeats)
    for period in range(1, 36):
        for start in range(70):
            words = [*range(100, 100 + start), *(list(range(period)) * min_repeats)]
            assert scan_runs(words, rules) == [
                PeriodicRun(start, period, min_repeats * period)
            ]
            assert scan_runs(words[:-1], rules) == []


def test_runs_are_ordered_by_end_position():
    assert scan_runs(([0] * 6 + [1]) * 4) == [
        PeriodicRun(0, 1, 6),
        PeriodicRun(7, 1, 6),
        PeriodicRun(14, 1, 6),
        PeriodicRun(21, 1, 6),
        PeriodicRun(0, 7, 28),
    ]


def test_scan_scales_to_long_texts_with_few_distinct_words():
    """A quadratic scan over all pairs of equal words would take billions of steps on each input."""
    assert scan_runs([0] * 200_000) == [PeriodicRun(0, 1, 200_000)]
    assert len(scan_runs(([0] * 399 + [1]) * 400)) == 401
    random_bits = np.random.default_rng(0).integers(2, size=50_000).tolist()
    assert PeriodicRun(0, 50_000, 200_000) in scan_runs(random_bits * 4)


def test_find_periodic_runs_matches_brute_force_and_preserves_clean_texts(spark):
    rng = random.Random(0)
    repeats = [
        (generate_text(-n, 1 + n % 7) + rng.choice(" \n\t")) * (n % 9)
        for n in range(60)
    ]
    periodic_texts = [
        f"{generate_text(n, n)} {repeat}{generate_text(n, 3)}"
        for n, repeat in enumerate(repeats)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        "a A a a a a",
        *(" ".join(rng.choices("aé", [5, 1], k=80)) for _ in range(60)),
    ]
    for text, (result,) in zip(
        texts,
        documents(spark, texts).select(find_periodic_runs()).collect(),
        strict=True,
    ):
        words = words_of(text)
        assert (result.n_words, result.runs) == (
            len(words),
            reference_periodic_runs(words),
        )
        assert words_of(result.collapsed) == remove_periodic_runs(words)
        assert result.runs or result.collapsed == text


def test_collapse_runs_preserves_layout_duplicate_rows_and_extra_columns(spark):
    long_text = " ".join(
        remove_periodic_runs(generate_text("long", 200_000).split(), max_period=8)
    )
    texts = ["Title\n\n" + "ha ho " * 5 + "\nend", f"{long_text} {'again ' * 9}"]
    docs = documents(spark, [texts[0], *texts], [None, None, 1]).selectExpr(
        "*", "1 AS runs", "2 AS collapsed"
    )
    expected = [(None, "Title\n\nha ho \nend", 1, 2)] * 2 + [
        (1, f"{long_text} again ", 1, 2)
    ]
    assert collapse_runs(docs).collect() == expected
    assert collapse_runs(docs.limit(0)).collect() == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three periods"):
        RunRules(min_repeats=2)
