"""Classification tags. They document a column's sensitivity; only masks restrict access to its values."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import quoted
from watchfloor.governance.masks import MASKS
from watchfloor.sources.schemas import TABLES, Tables

log = logging.getLogger(__name__)

Classifications = Mapping[str, Mapping[str, str]]

# The sensitive columns of each table and their classification.
CLASSIFICATIONS: Classifications = {
    "accounts": {"customer_name": "confidential", "email": "confidential"},
    "account_risk_scores": {"risk_score": "internal"},
    "risk_signals": {"signal_value": "internal"},
    "investigations": {"detailed_notes": "restricted", "source_methods": "restricted"},
    "indicators": {"source": "internal"},
}


def apply_classification_tags(
    df: DataFrame, table: str, classifications: Classifications = CLASSIFICATIONS
) -> DataFrame:
    """Attach the table's tags as column metadata, which is persisted in Parquet files and the catalog.

    A tag that cannot be attached is logged and skipped: tags are informational and must not block a load.
    """
    for column, level in classifications.get(table, {}).items():
        try:
            df = df.withMetadata(
                column, {"classification": level, "comment": f"classification: {level}"}
            )
        except AnalysisException as error:
            log.warning(
                "could not tag %s.%s as %s: %s",
                table,
                column,
                level,
                error.getCondition(),
            )
    return df


def create_tagged_view(spark: SparkSession, view: str, table: str, query: str) -> None:
    """Create or replace a catalog view of ``table``, with its tags as column comments and table properties."""
    tags = CLASSIFICATIONS.get(table, {})
    columns = ", ".join(
        (
            f"`{name}` COMMENT 'classification: {tags[name]}'"
            if name in tags
            else f"`{name}`"
        )
        for name in TABLES[table].schema.names
    )
    properties = ", ".join(
        f"'classification.{name}' = '{level}'" for name, level in tags.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({columns}) {properties and f'TBLPROPERTIES ({properties})'} AS {query}"
    )


def audit_sensitive_columns(
    tables: Tables, classifications: Classifications = CLASSIFICATIONS
) -> DataFrame:
    """Report the classification, masking status and non-null count of each tagged column."""
    reports = []
    for table in classifications:
        tagged_df = apply_classification_tags(tables[table], table, classifications)
        stats_exprs = [
            f"""struct('{table}' AS table_name, '{field.name}' AS column_name,
                       {quoted(field.metadata["classification"])} AS classification,
                       {field.name in MASKS.get(table, {})} AS masked, count({field.name}) AS filled_values)"""
            for field in tagged_df.schema
            if "classification" in field.metadata
        ]
        if stats_exprs:
            reports.append(
                tagged_df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")
            )
    return reduce(DataFrame.unionByName, reports)
