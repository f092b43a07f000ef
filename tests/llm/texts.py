"""Synthetic test texts and pure-Python reference implementations of the text operators."""

import random
import re
import string
from itertools import combinations, groupby

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ble ch de en er ha in ly on or re st the tion wh é ñ".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   words\n",
    "nul\x00byte and\x1cseparators\x85next\xa0line end",
    "ÉCOLE İstanbul ΟΔΟΣ 漢字 😀 é ́x",
    "it's 12,345 <|endoftext|> we'll\n\n\n  see  ",
    "x" * 3_000,
]


def generate_text(seed, n_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(20_000 ** rng.random()) for _ in range(n_words))
    return " ".join(
        _number_to_word(word_id) + rng.choice(["", "", "", "", "", "", "", ",", "."])
        for word_id in word_ids
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(spark, texts, ids=None):
    return make_df(
        spark, "doc_id bigint, text string", zip(ids or range(len(texts)), texts)
    )


def collect_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER))


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_lowercase_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def reference_components(
    sets: list[set], threshold_percent: int = 75, meet=lambda a, b: True
) -> list[int]:
    """Label each set with the smallest index in its connected component, using brute-force comparison.

    Two non-empty sets are connected if their Jaccard similarity is at least ``threshold_percent`` percent
    and ``meet`` accepts their indexes as a candidate pair.
    """
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        can_merge = sets[a] and labels[a] != labels[b]
        if (
            can_merge
            and 100 * len(sets[a] & sets[b])
            >= threshold_percent * len(sets[a] | sets[b])
            and meet(a, b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def reference_periodic_runs(
    words: list, min_words: int = 6, min_repeats: int = 4, max_period: int | None = None
) -> list[tuple]:
    """Return (start, smallest period, length) for each maximal periodic run, using brute-force comparison."""
    period_by_span = {}
    for period in range(1, (max_period or len(words) // min_repeats) + 1):
        start = 0
        for is_match, pairs in groupby(a == b for a, b in zip(words, words[period:])):
            n_pairs = len(list(pairs))
            if is_match and n_pairs + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, n_pairs + period), period)
            start += n_pairs
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )


def remove_periodic_runs(words: list, max_period: int | None = None) -> list:
    runs = reference_periodic_runs(words, max_period=max_period)
    dropped_indexes = {
        index
        for start, period, length in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indexes]


def _number_to_word(number: int) -> str:
    quotient, digit = divmod(number, len(_SYLLABLES))
    return _SYLLABLES[digit] + (_number_to_word(quotient) if quotient else "")
