"""Execute the tool calls for a batch of incidents and persist the results as evidence.

Each tool runs once over the batch's distinct arguments, and each output row is stored once in ``tool_outputs``.
A million incidents on an indicator that touched a million accounts therefore need two million rows rather than
their cross product.

Recommendations never embed output rows, even for small results. Their ``evidence_calls`` column references each call
and its row count; :mod:`watchfloor.cases.evidence` resolves those references.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import create_literal_df, to_columns, quoted
from watchfloor.operators.joins import BroadcastKeys, Keys, lookup_join, filter_by_keys
from watchfloor.sources.files import TIMESTAMP_FORMAT
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.registry import TOOLS, Tool

# Executes a tool's calls against a source other than the current warehouse tables.
ToolExecutor = Callable[[Tool, Keys], DataFrame]

# Arguments are pushed down as scan filters when a batch has at most this many distinct calls.
FILTERED_CALLS = 200

# A tool's arguments are broadcast up to this size in bytes, and shuffled otherwise.
BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 32

_OUTPUT_SCHEMA = (
    "tool string, argument string, rank bigint, tie_break string, output string"
)
_JSON_OPTIONS = f"map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {quoted(TIMESTAMP_FORMAT)})"


def call_id(run_id: str, tool: str, argument: str) -> str:
    """Build SQL for the deterministic id shared by identical calls within a run and by their output rows."""
    return f"left(sha2(concat_ws('/', {quoted(run_id)}, length({tool}), {tool}, {argument}), 256), 32)"


def gather_evidence(
    warehouse: Warehouse,
    calls: DataFrame,
    run_id: str,
    batch: str | None = None,
    toolbox: ToolExecutor | None = None,
) -> DataFrame:
    """Execute a run's ``(tool, argument)`` calls and return the rows appended to ``tool_outputs``.

    ``calls`` is read several times, so materialize it first. A run that gathers evidence in multiple steps must give
    each ``batch`` its own name.
    """
    outputs = [create_literal_df(calls.sparkSession, [], _OUTPUT_SCHEMA)]
    distinct_calls = (
        filter_by_keys(calls, "tool", list(TOOLS)).select("tool", "argument").distinct()
    )
    for name, keys in _get_arguments_by_tool(distinct_calls).items():
        tool = TOOLS[name]
        json_expr = f"to_json(struct({', '.join(tool.outputs)}), {_JSON_OPTIONS})"
        results = toolbox(tool, keys) if toolbox else tool.run(warehouse, keys)
        outputs.append(
            results.selectExpr(
                f"'{name}'", tool.key, tool.rank, tool.tie_break, json_expr
            )
        )
    output_df = reduce(DataFrame.union, outputs).withColumn(
        "call_id", expr(call_id(run_id, "tool", "argument"))
    )
    return warehouse.append("tool_outputs", output_df, batch or run_id)


def with_row_counts(calls: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add ``row_count``, the number of rows in ``outputs`` for each ``call_id``, or 0 if the tool returned none."""
    counts = outputs.groupBy("call_id").agg(expr("count(*) AS row_count"))
    return lookup_join(calls, counts, ["call_id"]).fillna(0, ["row_count"])


def _get_arguments_by_tool(calls: DataFrame) -> dict[str, Keys]:
    """Return each called tool's arguments as a filter list, broadcast keys or a DataFrame, depending on size."""
    size_expr = f"sum(coalesce(octet_length(argument), 0) + {_BYTES_PER_ROW}) AS size"
    tool_stats = sorted(
        calls.groupBy("tool").agg(*to_columns("count(*) AS calls", size_expr)).collect()
    )  # one row per tool
    if sum(stats.calls for stats in tool_stats) <= FILTERED_CALLS:
        call_rows = calls.collect()
        return {
            stats.tool: [call.argument for call in call_rows if call.tool == stats.tool]
            for stats in tool_stats
        }
    arguments = {}
    for stats in tool_stats:
        values = filter_by_keys(calls, "tool", stats.tool).select("argument")
        arguments[stats.tool] = (
            BroadcastKeys(values) if stats.size <= BROADCAST_BYTES else values
        )
    return arguments
