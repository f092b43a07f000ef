"""Many-to-one joins structured so that adaptive query execution (AQE) can split skewed partitions."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr, xxhash64

from watchfloor.functions.sql import create_literal_df, sql_string_list
from watchfloor.operators.reduce import first_per_key

# Maximum number of hash buckets that ``narrow`` broadcasts, regardless of key count.
NARROWING_SLOTS = 2**20

# Maximum number of keys that ``build_key_prefilter`` inlines in a filter predicate.
MAX_FILTER_KEYS = 200

# Approximate maximum rows per partition in ``lookup_join_many``. Their matching lookup rows are held in memory.
PART_ROWS = 100_000


@dataclass(frozen=True)
class BroadcastKeys:
    """A single-column DataFrame of keys known to be small enough to broadcast."""

    values: DataFrame


# Lookup keys: a single value, a short list, a broadcastable table, or the first column of a DataFrame of any size.
Keys = str | Sequence[str | None] | BroadcastKeys | DataFrame


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key. Null keys never match.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits the
    skewed partitions of ``df`` across several tasks.
    """
    return lookup_join_null_safe(
        df, lookup_df.where(" AND ".join(f"{key} IS NOT NULL" for key in on)), on, how
    )


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup_join`, but null keys match each other.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. With ``=``, a table just aggregated by the join key would not be
    reshuffled, leaving the hot key in one task. ``<=>`` partitions by different expressions, which
    keeps the join's partitioning independent of the surrounding operators.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join_many(
    df: DataFrame, lookups: Mapping[str, DataFrame], together: str
) -> DataFrame:
    """Left join a wide, materialized ``df`` to several ``lookups``, each on its own key, shuffling ``df`` only once.

    Each lookup row is replicated once to every partition of ``df`` that needs it, so a hot key costs one row per
    partition. Rows with the same value in the ``together`` column are co-located, unless that value is a hot key.
    """
    n_partitions = max(
        math.ceil(df.count() / PART_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    key_counts = df.groupBy(col(together).alias("_crowded")).agg(
        expr("count(*) AS _size")
    )
    hot_keys = broadcast(
        key_counts.where(f"_size > {PART_ROWS // 4}")
    )  # At most four keys per partition
    partition_hash_expr = (
        f"if(_size IS NULL, xxhash64({together}), xxhash64({', '.join(lookups)}))"
    )
    assigned_df = df.join(hot_keys, expr(f"{together} <=> _crowded"), "left").select(
        *df.columns, expr(f"int(pmod({partition_hash_expr}, {n_partitions})) AS _part")
    )
    joined_df = assigned_df.repartitionById(n_partitions, "_part")
    for key, lookup_df in lookups.items():
        partitions_by_key = assigned_df.groupBy(key).agg(
            expr("collect_set(_part) AS _parts")
        )
        replicated_df = lookup_df.join(partitions_by_key, key).selectExpr(
            "* EXCEPT (_parts)", "explode(_parts) AS _to"
        )
        build_side = (
            replicated_df.withColumnRenamed(key, "_key")
            .repartitionById(n_partitions, "_to")
            .hint("shuffle_hash")
        )
        joined_df = joined_df.join(
            build_side, expr(f"_part = _to AND {key} = _key"), "left"
        ).drop("_to", "_key")
    return joined_df.drop("_part")


def distinct_keys(spark: SparkSession, keys: Keys, column: str) -> DataFrame:
    """Return the distinct ``keys`` as a DataFrame with a single ``column``."""
    if isinstance(keys, Sequence):
        return create_literal_df(
            spark, [{column: key} for key in _literal_keys(keys)], f"{column} string"
        )
    keys_df = keys.values if isinstance(keys, BroadcastKeys) else keys
    return keys_df.selectExpr(f"`{keys_df.columns[0]}` AS {column}").distinct()


def is_broadcastable(keys: Keys | None) -> bool:
    """Return whether rows can be filtered by ``keys`` without a shuffle."""
    return isinstance(keys, (Sequence, BroadcastKeys))


def filter_by_keys(df: DataFrame, column: str, keys: Keys | None) -> DataFrame:
    """Return the rows whose ``column`` is in ``keys``, or all rows if ``keys`` is ``None``.

    Literal keys become a predicate that is pushed down to the scan. A table of keys is applied as a semi join.
    """
    if keys is None:
        return df
    if isinstance(keys, Sequence):
        return df.where(_in_predicate(column, keys))
    if isinstance(keys, BroadcastKeys):
        return df.join(
            broadcast(keys.values.toDF("_key")), expr(f"{column} = _key"), "left_semi"
        )
    return lookup_join(
        df, distinct_keys(df.sparkSession, keys, column), [column], "left_semi"
    )


def hash_bucket_expr(*columns: str) -> str:
    """Return SQL that hashes ``columns`` into one of ``NARROWING_SLOTS`` buckets."""
    return f"pmod(xxhash64({', '.join(columns)}), {NARROWING_SLOTS})"


def narrow(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` by ``keys`` before a shuffle, allowing false positives but never dropping a match.

    Use this when the key count is unknown. Only hash bucket ids are broadcast, so the filter is highly selective
    for a few keys and at worst keeps every row for billions of keys.
    """
    buckets = keys.selectExpr(f"{hash_bucket_expr(*on)} AS _slot").distinct()
    return df.join(
        broadcast(buckets), expr(f"{hash_bucket_expr(*on)} = _slot"), "left_semi"
    )


def build_key_prefilter(
    keys: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`narrow` prefilter for materialized ``keys``. Small sets use a predicate to skip Parquet row groups.

    With more keys than hash buckets most rows would pass anyway, so nothing is filtered or broadcast.
    """
    key_rows = keys.select(*on).take(MAX_FILTER_KEYS + 1)
    if len(key_rows) > MAX_FILTER_KEYS:
        n_keys = keys.select(approx_count_distinct(xxhash64(*on))).first()[0]
        return lambda df: df if n_keys > NARROWING_SLOTS else narrow(df, keys, on)
    values_by_column = {
        column: [row[column] for row in key_rows]
        for column, dtype in keys.dtypes
        if column in on and dtype == "string"
    }
    predicates = [
        f"({_in_predicate(column, values)} OR {column} IS NULL AND {None in values})"
        for column, values in values_by_column.items()
    ]
    return lambda df: df.where(" AND ".join(predicates) or "true")


def build_conditional_prefilter(
    requested_keys: Keys | None, matched_df: DataFrame
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a :func:`narrow` prefilter on ``matched_df``. A no-op for large key sets, which need most rows anyway."""
    return lambda df, column: (
        narrow(df, matched_df, [column]) if is_broadcastable(requested_keys) else df
    )


def aggregate_for_keys(
    df: DataFrame,
    column: str,
    keys: Keys | None,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``column``, and return results for ``keys`` only.

    Small key sets are filtered before aggregating, so only matching rows are shuffled. Large key sets are joined
    after aggregating, when hot keys have already been reduced.
    """
    return (
        aggregate(filter_by_keys(df, column, keys))
        if is_broadcastable(keys)
        else filter_by_keys(aggregate(df), column, keys)
    )


def index_by_any(
    df: DataFrame,
    columns: Sequence[str],
    key_column: str,
    order_by: Sequence[str],
    keys: Keys | None = None,
) -> DataFrame:
    """Return the first row by ``order_by`` for each value in any of ``columns``, with that value as ``key_column``.

    Joining to this index replaces ``a = key OR b = key``, which Spark could only run as a nested loop join.
    """
    if isinstance(keys, Sequence):
        df = df.where(" OR ".join(_in_predicate(column, keys) for column in columns))
    entries = df.selectExpr(
        "*", f"explode(array({', '.join(columns)})) AS {key_column}"
    ).where(f"{key_column} IS NOT NULL")
    return aggregate_for_keys(
        entries,
        key_column,
        keys,
        lambda candidates: first_per_key(candidates, [key_column], order_by),
    )


def _literal_keys(keys: str | Sequence[str | None]) -> list[str | None]:
    return [keys] if isinstance(keys, str) else list(dict.fromkeys(keys))


def _in_predicate(column: str, keys: str | Sequence[str | None]) -> str:
    values = sql_string_list(key for key in _literal_keys(keys) if key is not None)
    return f"{column} IN ({values})" if values else "false"
