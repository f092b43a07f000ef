"""DuckDB SQL equivalents of the tool queries."""

from watchfloor.functions.duckdb_sql import LATEST_SCORES, try_parse_json
from watchfloor.tools.registry import TOOLS

ACCOUNT_RISK_LOOKUP = f"""
SELECT account_id, customer_name, segment, risk_score, risk_band, top_signal
FROM accounts JOIN {LATEST_SCORES} USING (account_id)
WHERE account_id IN (SELECT account_id FROM incidents)"""

ACCOUNT_ACTIONS_LOOKUP = """
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY taken_at DESC NULLS LAST, action_id) AS position,
       * EXCLUDE (action_id, account_id)
FROM account_actions WHERE account_id IN (SELECT account_id FROM incidents)"""

PIVOT_INDICATOR = """
WITH asked AS (SELECT DISTINCT indicator_value AS lookup_key FROM incidents),
found AS (
    SELECT DISTINCT ON (lookup_key) * FROM asked JOIN indicators ON lookup_key IN (indicator_value, indicator_id)
    ORDER BY indicator_id),
siblings AS (
    SELECT lookup_key, count(*) AS total, min(other.indicator_value, 8) AS first_eight
    FROM found JOIN indicators other
      ON other.campaign_id = found.campaign_id AND other.indicator_value <> found.indicator_value
    GROUP BY lookup_key)
SELECT lookup_key, found.indicator_value, indicator_type, campaign_id, campaign_name, severity AS campaign_severity,
       actor_id, actor.actor_name, actor.aliases AS actor_aliases, family, threat, tags,
       coalesce(total, 0) AS sibling_count, coalesce(first_eight, []) AS sibling_indicators
FROM found LEFT JOIN campaigns USING (campaign_id) LEFT JOIN indicator_intel USING (indicator_id)
LEFT JOIN siblings USING (lookup_key)"""

BLAST_RADIUS = f"""
SELECT indicator_value, account_id, segment, risk_band, count(*) AS hits, max(created_at) AS last_seen
FROM incidents LEFT JOIN accounts USING (account_id) LEFT JOIN {LATEST_SCORES} USING (account_id)
WHERE indicator_value IS NOT NULL GROUP BY ALL"""

# Each distinct artifact in incidents, joined to its first matching verdict, if any.
ENRICHED = """(
    SELECT DISTINCT ON (indicator) indicator, v.* EXCLUDE (indicator_value),
           CASE WHEN indicator_id IS NULL THEN 'no_results' ELSE 'ok' END AS query_status
    FROM (SELECT DISTINCT indicator_value AS indicator FROM incidents WHERE indicator_value <> '')
    LEFT JOIN indicator_intel v ON indicator IN (indicator_value, payload_md5, payload_sha256)
    ORDER BY indicator_id)"""

ENRICH_INDICATOR = (
    f"SELECT indicator, query_status, threat, url_status, tags, family FROM {ENRICHED}"
)

ENRICHMENT_UPSERT = f"""
SELECT indicator AS indicator_value, indicator_id, query_status, threat, url_status, tags, family AS payload_signature,
       CASE WHEN indicator IN (SELECT indicator_value FROM incidents WHERE status = 'new')
            THEN TIMESTAMPTZ '2026-06-11 00:00:00+00' ELSE TIMESTAMPTZ '2026-06-10 00:00:00+00' END AS enriched_at
FROM {ENRICHED}"""

INDICATOR_INVESTIGATION = f"""
SELECT indicator AS indicator_value, query_status, e.family, campaign_id, actor_name, sibling_count,
       count(account_id) AS exposed_accounts,
       count(*) FILTER (risk_band IN ('high', 'critical')) AS high_risk_accounts,
       max(risk_score) AS max_risk_score,
       count(*) FILTER (account_id IN (SELECT account_id FROM account_actions)) AS actioned_accounts
FROM {ENRICHED} e
LEFT JOIN ({PIVOT_INDICATOR}) ON lookup_key = indicator
JOIN (SELECT DISTINCT indicator_value AS indicator, account_id FROM incidents) USING (indicator)
LEFT JOIN ({ACCOUNT_RISK_LOOKUP}) USING (account_id)
WHERE indicator IN (SELECT indicator_value FROM incidents WHERE status = 'new')
GROUP BY 1, 2, 3, 4, 5, 6"""


def row_count(tool: str, argument: str) -> str:
    """Build a SQL expression for the number of rows that ``tool`` returns for ``argument``."""
    return f"""CASE {tool}
        WHEN 'enrich_indicator' THEN 1
        WHEN 'pivot_indicator' THEN
            (SELECT least(count(*), 1) FROM indicators x WHERE {argument} IN (x.indicator_value, x.indicator_id))
        WHEN 'blast_radius' THEN
            (SELECT count(DISTINCT [x.account_id]) FROM incidents x WHERE x.indicator_value = {argument})
        WHEN 'get_account_risk' THEN
            (SELECT count(*) FROM accounts x SEMI JOIN account_risk_scores USING (account_id)
             WHERE x.account_id = {argument})
        ELSE (SELECT count(*) FROM account_actions x WHERE x.account_id = {argument}) END"""


TOOL_SMOKE_CHECK = f"""
WITH examples(tools, example, argument) AS (
    SELECT ['get_account_risk', 'get_account_actions'], 'account', min(nullif(account_id, '')) FROM account_risk_scores
    UNION ALL
    SELECT ['pivot_indicator', 'blast_radius'], 'seen', min(nullif(indicator_value, ''))
    FROM incidents JOIN indicator_intel USING (indicator_value)
    UNION ALL
    SELECT ['enrich_indicator'], 'url', min(nullif(indicator_value, '')) FROM indicator_intel WHERE feed_type = 'url'
    UNION ALL
    SELECT ['enrich_indicator'], 'hash', min(nullif(payload_sha256, '')) FROM indicator_intel)
SELECT *, {row_count("tool", "argument")} AS row_count
FROM (SELECT unnest(tools) AS tool, example, argument FROM examples WHERE argument IS NOT NULL)"""

_DESCRIPTIONS = ", ".join(
    f"('{name}', $${tool.description}$$)" for name, tool in TOOLS.items()
)

TOOL_CATALOG_USAGE = f"""
WITH entries AS (
    SELECT recommendation_id, recommended_by, unnest(json_keys(j)) AS tool, unnest(j -> '$.*') AS output,
           generate_subscripts(json_keys(j), 1) AS place
    FROM (SELECT *, {try_parse_json("evidence", "OBJECT")} AS j FROM triage_recommendations)),
used AS (
    SELECT tool, recommended_by, CAST(json_array_length(output) AS BIGINT) AS n
    FROM (SELECT DISTINCT ON (recommendation_id, tool) * FROM entries ORDER BY place DESC)
    WHERE json_type(output) = 'ARRAY')
SELECT tool, description IS NOT NULL AS registered,
       CASE WHEN description IS NULL THEN NULL WHEN tool LIKE 'get_account%' THEN 'acct' ELSE 'ind' END AS parameter,
       description, count(n) AS uses, count(n) FILTER (recommended_by = 'triage-agent') AS agent_uses,
       count(n) FILTER (n = 0) AS empty_uses, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_returned,
       coalesce(max(n), 0) AS max_rows
FROM (VALUES {_DESCRIPTIONS}) tools(tool, description) FULL JOIN used USING (tool) GROUP BY ALL"""
