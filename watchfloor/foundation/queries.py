"""Checks to run on a directory of tables before and after tenant setup."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from watchfloor.foundation.load import SOURCE_TIERS
from watchfloor.foundation.tenants import count_prefix_collisions
from watchfloor.sources.warehouse import Warehouse


def tenant_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the namespace prefix derived from each user's email and the number of users sharing it."""
    return count_prefix_collisions(Warehouse.reading(spark, sf_dir)["accounts"])


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each existing source table and whether it passes the non-empty check."""
    tables = Warehouse.reading(spark, sf_dir)
    row_counts = (
        tables[name].selectExpr(
            f"'{tier}' AS tier",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(*) > 0 AS passed",
        )
        for name, tier in SOURCE_TIERS.items()
        if name in tables
    )
    return reduce(DataFrame.union, row_counts)
