"""Row numbers and running aggregates that avoid moving a whole table, or all rows of a key, into a single task.

A window function processes each window partition in one task. These operators first range-partition the rows into
evenly sized slices, regardless of key boundaries. Slices are processed independently and exchange only summaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from watchfloor.functions.sql import nested_literal, to_columns
from watchfloor.operators.joins import lookup_join
from watchfloor.session import checkpoint

SortOrder = Sequence[Column | str]

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_BITS = 33

# SQL templates that combine a slice's running aggregate with the carry-over from preceding slices.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position`` as the first column."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def number_rows(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``: a 1-based bigint row number, sorted by ``order_by`` and restarting for each ``within`` group.

    Tied rows get consecutive positions. The ``within`` columns must not be null.
    """
    sort_keys = [*within, *order_by]
    partitioned_df = checkpoint(
        _slice(df, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_sizes = dict(
        partitioned_df.groupBy("_slice").count().collect()
    )  # One row per shuffle partition
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    numbered_df = partitioned_df.withColumn(
        "_starts", nested_literal(list(offsets), "array<bigint>")
    ).selectExpr(
        f"_starts[_slice] + (_row & {2**_ROW_BITS - 1}) AS position",
        "* EXCEPT (_starts, _slice, _row)",
    )
    if not within:
        return numbered_df
    group_offsets_df = numbered_df.groupBy(*within).agg(expr("min(position) AS _start"))
    return lookup_join(numbered_df, group_offsets_df, within).selectExpr(
        "position - _start + 1 AS position", "* EXCEPT (position, _start)"
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running 'sum', 'min' or 'max' per key, sorted by ``order_by``.

    The aggregate includes the current row and skips nulls.
    """
    partitioned_df = checkpoint(
        _slice(df, [*keys, *order_by]).selectExpr("*", "spark_partition_id() AS _slice")
    )

    preceding_window = f"(PARTITION BY {', '.join(keys)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carryover_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(
            *to_columns(
                *(
                    f"{function}({column}) AS {column}"
                    for column, function in aggregations.items()
                )
            )
        )
        .selectExpr(
            f"struct({', '.join(keys)}, _slice) AS _continues",
            f"count(*) OVER {preceding_window} AS _earlier_slices",
            *(
                f"{function}({column}) OVER {preceding_window} AS _carried_{column}"
                for column, function in aggregations.items()
            ),
        )
        .where("_earlier_slices > 0")
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = partitioned_df.withColumns(
        {
            column: expr(f"{function}({column})").over(running_window)
            for column, function in aggregations.items()
        }
    )
    # Safe to broadcast: only a slice's first key can span earlier slices, so at most one row per shuffle partition.
    joined_df = partial_df.join(
        broadcast(carryover_df),
        expr(f"struct({', '.join(keys)}, _slice) = _continues"),
        "left",
    )
    combined_exprs = {
        column: _COMBINE_TEMPLATES[function].format(column, f"_carried_{column}")
        for column, function in aggregations.items()
    }
    return joined_df.selectExpr(
        *(f"{combined_exprs.get(column, column)} AS {column}" for column in df.columns)
    )


def _slice(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by ``order_by``. The boundaries are sampled, so checkpoint the result before reading it twice.

    The input partition ID breaks ties. This spreads even large numbers of identical rows across partitions and,
    unlike a random salt, sends a row to the same partition when a task is retried.
    """
    return (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
