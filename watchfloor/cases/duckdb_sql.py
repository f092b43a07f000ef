"""DuckDB SQL equivalents of the case queries."""

from watchfloor.functions.duckdb_sql import LATEST_SCORES, try_parse_json, words
from watchfloor.vocabulary import TOOL_PARAMETERS

_LATEST_RECOMMENDATION_SUBQUERY = """(
    SELECT DISTINCT ON (incident_id) * FROM triage_recommendations
    ORDER BY recommended_at DESC NULLS LAST, recommendation_id)"""

RECENT_RECOMMENDATIONS = """
SELECT CAST(row_number() OVER (ORDER BY recommended_at DESC NULLS LAST, recommendation_id) AS INT) AS position,
       * EXCLUDE (evidence, recommended_by)
FROM triage_recommendations QUALIFY position <= 100"""

LATEST_RECOMMENDATION = f"""
SELECT incident_id, recommendation_id, matched_rule_id, recommended_play, rationale, recommended_at,
       coalesce(list_sort(json_keys(j)), []) AS evidence_tools,
       CAST(coalesce(list_sum(json_array_length(j, '$.*')), 0) AS INT) AS evidence_rows
FROM (SELECT *, {try_parse_json("evidence", "OBJECT")} AS j FROM {_LATEST_RECOMMENDATION_SUBQUERY})"""

ACCOUNT_RISK_CARD = f"""
SELECT account_id, '***REDACTED***' AS customer_name, segment, plan_tier, region, status,
       CAST(NULL AS INT) AS risk_score, risk_band, score_date, top_signal
FROM accounts LEFT JOIN {LATEST_SCORES} USING (account_id)"""

INCIDENT_DRILL = f"""
SELECT i.incident_id, created_at, narrative, i.indicator_value, i.account_id, i.status, scenario_label,
       matched_rule_id, recommended_play, rationale, recommended_at,
       family, threat, tags, url_status, feed_type, host, feed_reference,
       customer_name, segment, plan_tier, region, a.status AS account_status,
       risk_score, risk_band, score_date, top_signal
FROM incidents i
LEFT JOIN {_LATEST_RECOMMENDATION_SUBQUERY} r ON r.incident_id = i.incident_id
LEFT JOIN (SELECT DISTINCT ON (indicator_value) * FROM indicator_intel ORDER BY indicator_id) v
       ON v.indicator_value = i.indicator_value
LEFT JOIN accounts a ON a.account_id = i.account_id
LEFT JOIN {LATEST_SCORES} s ON s.account_id = a.account_id"""

EVIDENCE_CELLS = f"""
WITH tools AS MATERIALIZED (
    SELECT recommendation_id, unnest(json_keys(j)) AS tool, unnest(j -> '$.*') AS output
    FROM (SELECT *, {try_parse_json("evidence", "OBJECT")} AS j FROM triage_recommendations)),
lines AS MATERIALIZED (
    SELECT recommendation_id, tool, generate_subscripts(output -> '$[*]', 1) - 1 AS row_no,
           unnest(output -> '$[*]') AS line
    FROM tools),
unreadable AS (
    SELECT recommendation_id FROM tools WHERE json_type(output) IS DISTINCT FROM 'ARRAY'
    UNION SELECT recommendation_id FROM lines WHERE json_type(line) IS DISTINCT FROM 'OBJECT'),
cells AS (
    SELECT *, CASE WHEN json_type(cell) = 'ARRAY' THEN [coalesce(item, 'null') FOR item IN (cell ->> '$[*]')]
                   WHEN json_type(cell) = 'VARCHAR' AND field IN ('tags', 'sibling_indicators')
                   THEN [piece FOR piece IN string_split(cell ->> '$', ';') IF piece <> '']
                   ELSE [nullif(cell ->> '$', '')] END AS items
    FROM (SELECT *, unnest(json_keys(line)) AS field, unnest(line -> '$.*') AS cell FROM lines)),
flat AS (
    SELECT recommendation_id, tool, row_no, field, unnest(range(greatest(len(items), 1))) AS item_no,
           unnest(items) AS value
    FROM cells
    UNION ALL BY NAME
    SELECT recommendation_id, tool FROM tools WHERE json_array_length(output) = 0)
SELECT recommendation_id, tool, coalesce(list_position({words(TOOL_PARAMETERS)}, tool), 6) AS tool_order,
       CAST(row_no AS INT) AS row_no, field, CAST(item_no AS INT) AS item_no, value
FROM flat ANTI JOIN unreadable USING (recommendation_id)"""
