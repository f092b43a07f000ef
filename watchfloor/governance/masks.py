"""Column masks.

A mask replaces its column directly above the scan, so filters, joins and sorts only ever see the masked
value and the original column is pruned from the Parquet read. Masks apply only to access through the
warehouse or the catalog. They do not protect against direct file access.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import sql_string_list
from watchfloor.governance.policy import Identity

REDACTED = "***REDACTED***"

# SQL expressions that replace sensitive columns for unprivileged callers.
TEXT_MASK = f"'{REDACTED}'"
SCORE_MASK = "CAST(NULL AS int)"

# Tool output fields that are copied from those sensitive columns.
TEXT_FIELDS = ("customer_name", "email")
SCORE_FIELDS = ("risk_score",)


def redact_cells(row_map: str) -> str:
    """Redact names, emails and scores in an evidence row, represented as a map from field name to variant."""
    mask_expr = f"""CASE WHEN field IN ({sql_string_list(TEXT_FIELDS)}) THEN CAST({TEXT_MASK} AS variant)
                    WHEN field NOT IN ({sql_string_list(SCORE_FIELDS)}) THEN value END"""
    return f"transform_values({row_map}, (field, value) -> {mask_expr})"


MASKS = {
    "accounts": {"customer_name": TEXT_MASK, "email": TEXT_MASK},
    "account_risk_scores": {"risk_score": SCORE_MASK},
    "current_risk": {"risk_score": SCORE_MASK},
    "model_replies": {
        column: f"if({column} IS NULL, NULL, {TEXT_MASK})"
        for column in ("reply", "error")
    },
    "tool_outputs": {
        "output": f"""to_json({redact_cells("from_json(output, 'map<string, variant>')")})"""
    },
}


def masked(df: DataFrame, table: str, caller: Identity) -> DataFrame:
    """Apply the column masks for ``table`` unless ``caller`` is privileged."""
    if table not in MASKS or caller.privileged:
        return df
    return df.withColumns(
        {column: expr(mask_expr) for column, mask_expr in MASKS[table].items()}
    )
