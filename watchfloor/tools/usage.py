"""Tool usage statistics from stored evidence, including how often each tool returns no rows."""

from pyspark.sql import DataFrame

from watchfloor.cases.evidence import EVIDENCE_ROW_COUNTS
from watchfloor.functions.sql import to_columns
from watchfloor.tools.registry import TOOL_LIST_SQL
from watchfloor.vocabulary import AGENT_NAME


def tool_usage(recommendations: DataFrame) -> DataFrame:
    """Return usage statistics for each tool that is registered or has a result array in a recommendation's evidence."""
    tool_calls = recommendations.selectExpr(
        "recommended_by", f"explode_outer({EVIDENCE_ROW_COUNTS}) AS (tool, size)"
    )
    usage_stats = (
        tool_calls.where("size IS NOT NULL")
        .groupBy("tool")
        .agg(
            *to_columns(
                "count(*) AS uses",
                f"count_if(recommended_by = '{AGENT_NAME}') AS agent_uses",
                "count_if(size = 0) AS empty_uses",
                "sum(size) AS rows_returned",
                "max(size) AS max_rows",
            )
        )
    )
    report = (
        recommendations.sparkSession.sql(TOOL_LIST_SQL)
        .join(usage_stats, "tool", "full")
        .fillna(0)
    )
    return report.selectExpr(
        "tool", "parameter IS NOT NULL AS registered", "* EXCEPT (tool)"
    )
