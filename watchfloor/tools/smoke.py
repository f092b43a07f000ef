"""Release smoke test that calls every tool by name with example arguments from the data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from watchfloor.functions.sql import create_literal_df
from watchfloor.sources.schemas import Tables
from watchfloor.tools.registry import call_tool

# The tool name and example argument type for each call.
SMOKE_CALLS = (
    ("get_account_risk", "account"),
    ("get_account_actions", "account"),
    ("pivot_indicator", "seen"),
    ("blast_radius", "seen"),
    ("enrich_indicator", "url"),
    ("enrich_indicator", "hash"),
)


def example_arguments(tables: Tables) -> dict[str, str]:
    """Select a scored account, a feed indicator seen in an incident, a feed URL and a payload hash, where available."""
    intel = tables["indicator_intel"]
    incident_values, feed_values = (
        df.select("indicator_value").distinct() for df in (tables["incidents"], intel)
    )
    candidates = {
        "account": tables["account_risk_scores"].select("account_id"),
        "seen": incident_values.join(feed_values, "indicator_value"),
        "url": intel.where("feed_type = 'url'").select("indicator_value"),
        "hash": intel.select("payload_sha256"),
    }
    example_dfs = (
        df.toDF("value")
        .where("value <> ''")
        .selectExpr(f"'{example}' AS example", "min(value) AS argument")
        for example, df in candidates.items()
    )
    return dict(
        reduce(DataFrame.union, example_dfs).where("argument IS NOT NULL").collect()
    )


def run_smoke_check(tables: Tables) -> DataFrame:
    """Call each tool with its example arguments and return the row count per call."""
    arguments = example_arguments(tables)
    count_dfs = [
        call_tool(tables, tool, arguments[example]).select(
            lit(tool), lit(example), lit(arguments[example]), expr("count(*)")
        )
        for tool, example in SMOKE_CALLS
        if example in arguments
    ]
    schema = "tool string, example string, argument string, row_count bigint"
    return reduce(
        DataFrame.union,
        count_dfs,
        create_literal_df(tables["incidents"].sparkSession, [], schema),
    )
