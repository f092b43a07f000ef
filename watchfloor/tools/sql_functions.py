"""Expose the tools as SQL table functions: ``SELECT * FROM blast_radius('10.0.0.1')``.

These are single-key lookups for analysts and SQL clients. Each filters its tables by the argument before
aggregating. For many keys, use the DataFrame versions, which return the same rows.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from watchfloor.functions.sql import quoted
from watchfloor.operators.joins import hash_bucket_expr
from watchfloor.sources.schemas import Tables
from watchfloor.tools.indicators import MAX_SIBLINGS
from watchfloor.tools.registry import TOOL_LIST_SQL, TOOLS

TOOL_TABLES = (
    "accounts",
    "account_risk_scores",
    "account_actions",
    "incidents",
    "indicators",
    "indicator_intel",
    "campaigns",
)

_FUNCTION_BODIES = {
    "enrich_indicator": """
        SELECT {argument} AS indicator, if(verdict IS NULL, 'no_results', 'ok') AS query_status, verdict.*
        FROM (SELECT min_by(struct(threat, url_status, tags, family), indicator_id) AS verdict
              FROM {indicator_intel}
              WHERE {argument} <> ''
                AND (indicator_value = {argument} OR payload_md5 = {argument} OR payload_sha256 = {argument}))""",
    "pivot_indicator": """
        WITH found AS (
            SELECT indicator_id, indicator_value, indicator_type, campaign_id
            FROM {indicators}
            WHERE indicator_value = {argument} OR indicator_id = {argument}
            ORDER BY indicator_id LIMIT 1),
        siblings AS (
            SELECT campaign_id, other.indicator_value AS sibling
            FROM {indicators} AS other LEFT SEMI JOIN found
              ON other.campaign_id = found.campaign_id AND other.indicator_value <> found.indicator_value),
        counted AS (SELECT campaign_id, count(*) AS siblings FROM siblings GROUP BY campaign_id),
        shown AS (
            SELECT campaign_id, sort_array(collect_list(sibling)) AS first_siblings
            FROM (SELECT * FROM siblings ORDER BY sibling LIMIT {siblings_shown})
            GROUP BY campaign_id)
        SELECT found.indicator_value, indicator_type, campaign_id, campaign_name, severity AS campaign_severity,
               actor_id, actor.actor_name, actor.aliases AS actor_aliases, family, threat, tags,
               coalesce(siblings, 0) AS sibling_count, coalesce(first_siblings, array()) AS sibling_indicators
        FROM found
        LEFT JOIN {indicator_intel} USING (indicator_id)
        LEFT JOIN {campaigns} USING (campaign_id)
        LEFT JOIN counted USING (campaign_id)
        LEFT JOIN shown USING (campaign_id)""",
    "blast_radius": """
        WITH exposed AS (
            SELECT account_id, count(*) AS hits, max(created_at) AS last_seen
            FROM {incidents} WHERE indicator_value = {argument} GROUP BY account_id),
        slots AS (SELECT DISTINCT {account_slot} AS slot FROM {incidents} WHERE indicator_value = {argument}),
        segments AS (
            SELECT /*+ BROADCAST(slots) */ account_id, segment
            FROM {accounts} LEFT SEMI JOIN slots ON {account_slot} = slot),
        bands AS (
            SELECT /*+ BROADCAST(slots) */ account_id, max_by(risk_band, struct(score_date, score_id)) AS risk_band
            FROM {account_risk_scores} LEFT SEMI JOIN slots ON {account_slot} = slot
            GROUP BY account_id)
        SELECT account_id, segment, risk_band, hits, last_seen
        FROM exposed LEFT JOIN segments USING (account_id) LEFT JOIN bands USING (account_id)
        ORDER BY hits DESC, account_id""",
    "get_account_risk": """
        SELECT account_id, customer_name, segment, score.*
        FROM (SELECT account_id,
                     max_by(struct(risk_score, risk_band, top_signal), struct(score_date, score_id)) AS score
              FROM {account_risk_scores} WHERE account_id = {argument} GROUP BY account_id)
        JOIN {accounts} USING (account_id)""",
    "get_account_actions": """
        SELECT * EXCEPT (action_id, account_id) FROM {account_actions}
        WHERE account_id = {argument}
        ORDER BY taken_at DESC NULLS LAST, action_id""",
}


def create_tool_functions(
    spark: SparkSession, relations: Mapping[str, str], namespace: str | None = None
) -> None:
    """Create the five functions and the ``tool_list`` view. ``relations`` maps each of ``TOOL_TABLES`` to its SQL name.

    If ``namespace`` is set, they are persisted in the catalog; otherwise they are temporary and session-scoped.
    """
    modifier, prefix = ("", f"{namespace}.") if namespace else ("TEMPORARY", "")
    for name, tool in TOOLS.items():
        body = _FUNCTION_BODIES[name].format(
            **relations,
            argument=tool.sql_parameter,
            siblings_shown=MAX_SIBLINGS,
            account_slot=hash_bucket_expr("account_id"),
        )
        spark.sql(
            f"CREATE OR REPLACE {modifier} FUNCTION {prefix}{name}"
            f"({tool.sql_parameter} string COMMENT {quoted(tool.parameter)}) "
            f"RETURNS TABLE COMMENT {quoted(tool.description)} RETURN {body}"
        )
    spark.sql(f"CREATE OR REPLACE {modifier} VIEW {prefix}tool_list AS {TOOL_LIST_SQL}")


def register_tools(spark: SparkSession, tables: Tables) -> None:
    """Register the tools as session-scoped SQL functions, preserving any column masks applied by ``tables``."""
    suffix = uuid.uuid4().hex
    relations = {name: f"{name}_{suffix}" for name in TOOL_TABLES}
    for name, view in relations.items():
        tables[name].createTempView(view)
    create_tool_functions(spark, relations)
