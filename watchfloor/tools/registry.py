"""Registry that lets plans, agents and front ends look up tools by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import sql_string_list
from watchfloor.functions.times import descending_time_key
from watchfloor.operators.joins import Keys
from watchfloor.sources.schemas import Tables
from watchfloor.tools.accounts import get_account_actions, get_account_risk
from watchfloor.tools.indicators import blast_radius, enrich_indicator, pivot_indicator
from watchfloor.vocabulary import TOOL_PARAMETERS


@dataclass(frozen=True)
class Tool:
    """A tool definition. ``run`` accepts any number of keys and returns each row's lookup key in the ``key`` column.

    ``outputs`` lists the columns returned by a single call. Rows are sorted by the numeric expression ``rank``, then
    by the string expression ``tie_break`` with nulls last.
    """

    run: Callable[[Tables, Keys], DataFrame]
    description: str
    key: str
    outputs: tuple[str, ...]
    rank: str = "0L"
    tie_break: str = "string(NULL)"

    @property
    def name(self) -> str:
        return self.run.__name__

    @property
    def parameter(self) -> str:
        return TOOL_PARAMETERS[self.name]

    @property
    def sql_parameter(self) -> str:
        """The SQL parameter name, abbreviated so that a column of the same name does not shadow it."""
        return {"indicator": "ind", "account_id": "acct"}[self.parameter]


TOOLS = {
    tool.name: tool
    for tool in (
        Tool(
            enrich_indicator,
            "Says whether the threat feed knows a URL, host or file hash as bad, and what it knows.",
            key="indicator",
            outputs=(
                "indicator",
                "query_status",
                "threat",
                "url_status",
                "tags",
                "family",
            ),
        ),
        Tool(
            pivot_indicator,
            "Finds the campaign and actor behind an indicator value or id, and the campaign's other indicators.",
            key="lookup_key",
            outputs=(
                "indicator_value",
                "indicator_type",
                "campaign_id",
                "campaign_name",
                "campaign_severity",
                "actor_id",
                "actor_name",
                "actor_aliases",
                "family",
                "threat",
                "tags",
                "sibling_count",
                "sibling_indicators",
            ),
        ),
        Tool(
            blast_radius,
            "Lists the accounts that have had incidents on an indicator value, most affected first.",
            key="indicator_value",
            outputs=("account_id", "segment", "risk_band", "hits", "last_seen"),
            rank="-hits",
            tie_break="account_id",
        ),
        Tool(
            get_account_risk,
            "Gives an account's current risk. Name and score are masked for unprivileged callers.",
            key="account_id",
            outputs=(
                "account_id",
                "customer_name",
                "segment",
                "risk_score",
                "risk_band",
                "top_signal",
            ),
        ),
        Tool(
            get_account_actions,
            "Lists what has been done to protect an account, newest first.",
            key="account_id",
            outputs=(
                "action_type",
                "reason_summary",
                "taken_by",
                "taken_at",
                "related_investigation_id",
            ),
            rank=descending_time_key("taken_at"),
            tie_break="action_id",
        ),
    )
}

# Query that lists the tools so SQL users can discover them.
TOOL_LIST_SQL = "SELECT * FROM VALUES {} AS tools(tool, parameter, description)".format(
    ", ".join(
        f"({sql_string_list((tool.name, tool.sql_parameter, tool.description))})"
        for tool in TOOLS.values()
    )
)


def find_tool(name: str) -> Tool:
    if name not in TOOLS:
        raise ValueError(f"there is no tool {name!r}; the tools are {', '.join(TOOLS)}")
    return TOOLS[name]


def call_tool(tables: Tables, name: str, argument: str) -> DataFrame:
    """Run a tool for one argument and return rows in the tool's sort order. The argument is never evaluated as SQL."""
    tool = find_tool(name)
    sort_order = expr(tool.rank), expr(tool.tie_break).asc_nulls_last()
    return tool.run(tables, argument).orderBy(*sort_order).selectExpr(*tool.outputs)


def tool_specs() -> list[dict]:
    """Return each tool's name, description and required parameter in the JSON Schema format for LLM tool calling."""
    return [
        {
            "name": tool.name,
            "description": tool.description,
            "parameters": {
                "type": "object",
                "properties": {tool.parameter: {"type": "string"}},
                "required": [tool.parameter],
            },
        }
        for tool in TOOLS.values()
    ]
