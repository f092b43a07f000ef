"""Literals and small helpers for composing Spark SQL expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def quoted(value: str) -> str:
    """Return ``value`` as a SQL string literal, escaping backslashes, quotes and ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
        + "'"
    )


def sql_string_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for an ``IN (...)`` list or an ``array(...)``."""
    return ", ".join(quoted(value) for value in values)


def map_lookup(key_expr: str, mapping: Mapping[str, str]) -> str:
    """Build a ``CASE`` expression that looks up ``key_expr`` in ``mapping``, returning null for a missing key."""
    branches = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {branches} END"


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for ``agg`` and other methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a single literal, which Catalyst constant-folds before execution."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], columns: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal records without starting a Python worker."""
    df = spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, f"array<struct<{columns}>>"))
    )
    return df if records else df.limit(0)


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into the filters and lambdas that use it, which can parse the same
    document a dozen times. It never inlines the output of a generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")
