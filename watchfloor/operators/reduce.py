"""Deduplicate to one row per key using an aggregate, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort lowest."""
    return _reduce_by_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls sort lowest."""
    return _reduce_by_key(df, keys, order_by, "max_by")


def _reduce_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    # Catalyst cannot prune columns packed into the struct, so callers should select the columns they need first.
    value_cols = ", ".join(f"`{column}`" for column in df.columns if column not in keys)
    selected_row = expr(
        f"{agg_function}(struct({value_cols}), struct({', '.join(order_by)})) AS _chosen"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "_chosen.*")
