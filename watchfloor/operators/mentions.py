"""Search texts for all tokens of a vocabulary at once (Aho and Corasick, "Efficient string matching", 1975).

The automaton scans each text once, regardless of how many tokens there are or how they overlap. It is broadcast to
every executor, so the vocabulary is sized first and split into enough passes to bound each automaton's memory use.
"""

import math
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, expr, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from watchfloor.session import stage

# Target size of the terms in one pass, in bytes. The automaton uses roughly 40 times as much memory.
BYTES_PER_PASS = 4 * 2**20

# SQL aggregate that estimates the size of a terms table in bytes.
TERM_BYTES_EXPR = "coalesce(sum(octet_length(token) + 16), 0)"


def with_mentions(
    df: DataFrame, text_expr: str, tokens: DataFrame, pass_bytes: int = BYTES_PER_PASS
) -> DataFrame:
    """Add ``mentions``: the sorted, distinct values of ``tokens.token`` that occur in ``text_expr``."""
    terms = tokens.where("token <> ''").select("token").distinct()
    passes = split_into_passes(
        terms, "token", terms.selectExpr(TERM_BYTES_EXPR).first()[0], pass_bytes
    )
    result_df = search_texts(
        df,
        text_expr,
        passes,
        lambda matched_terms: sorted(token for (token,) in matched_terms),
        "array<string>",
        lambda acc, pass_result: sort_array(concat(acc, pass_result)),
    )
    return result_df.withColumnRenamed("found", "mentions")


def split_into_passes(
    terms: DataFrame, partition_col: str, size: int, pass_bytes: int
) -> list[DataFrame]:
    """Hash-partition ``terms`` (``size`` bytes in total) on ``partition_col`` into passes of about ``pass_bytes``."""
    n_passes = max(1, math.ceil(size / pass_bytes))
    return [
        terms.where(f"pmod(xxhash64({partition_col}), {n_passes}) = {pass_index}")
        for pass_index in range(n_passes)
    ]


def search_texts(
    df: DataFrame,
    text_expr: str,
    passes: list[DataFrame],
    result_fn: Callable[[list[tuple]], object],
    result_type: str,
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``found``: ``result_fn`` applied to the terms that occur in ``text_expr``. Requires no shuffle.

    Each element of ``passes`` is a terms table whose first column is the token. ``result_fn`` runs on the executors,
    once per distinct set of matched tokens in a batch, and ``merge_fn`` combines the results of two passes.
    """
    text_col = expr(f"make_valid_utf8(coalesce({text_expr}, ''))")
    for pass_index, terms in enumerate(passes):
        result_col = _build_search_function(
            terms, result_fn, DataType.fromDDL(result_type)
        )(text_col)
        if (
            pass_index
        ):  # Materialize between passes to keep only one automaton in memory at a time
            df = stage(df)
            result_col = merge_fn(col("found"), result_col)
        df = df.withColumn("found", result_col)
    return df


def _build_search_function(
    terms: DataFrame, result_fn: Callable[[list[tuple]], object], result_type: DataType
) -> Callable[..., Column]:
    terms_by_token = defaultdict(list)
    for term in terms.collect():  # Bounded by the pass size
        terms_by_token[term[0]].append(tuple(term))
    driver_automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token_id, token in enumerate(terms_by_token):
        driver_automaton.add_word(token, token_id)
    driver_automaton.make_automaton()
    broadcast_index = terms.sparkSession.sparkContext.broadcast(
        (driver_automaton if terms_by_token else None, list(terms_by_token.values()))
    )
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def search(texts: pa.Array) -> pa.Array:
        automaton, terms_by_token_id = broadcast_index.value
        match_set_indices: dict[frozenset[int], int] = {}
        match_sets = (
            (
                frozenset(token_id for _, token_id in automaton.iter(text))
                if terms_by_token_id
                else ()
            )
            for text in texts.to_pylist()
        )
        result_indices = pa.array(
            [
                match_set_indices.setdefault(token_ids, len(match_set_indices))
                for token_ids in match_sets
            ],
            pa.int32(),
        )
        results = [
            result_fn(
                [term for token_id in token_ids for term in terms_by_token_id[token_id]]
            )
            for token_ids in match_set_indices
        ]
        return pa.array(results, arrow_type).take(result_indices)

    return search
