"""DuckDB SQL reference implementations of the triage queries."""

from watchfloor.functions.duckdb_sql import (
    LATEST_SCORES,
    EXPECTED_PLAYS_SQL,
    normalize,
    try_parse_json,
    rounded_percent,
    words,
)
from watchfloor.plans.duckdb_sql import ARGUMENTS, LAST_STEPS
from watchfloor.runbook.duckdb_sql import MINED_RULES, RULE_TOKENS
from watchfloor.tools.duckdb_sql import BLAST_RADIUS, row_count
from watchfloor.vocabulary import ACTIONS, PLAYS, TOOL_PARAMETERS


def _matches_sql(predicate: str, tokens_sql: str) -> str:
    """Build SQL that matches each incident satisfying ``predicate`` to its best rule in ``tokens_sql``."""
    return f"""(
    WITH queue AS MATERIALIZED (SELECT *, {normalize("narrative")} AS folded FROM incidents WHERE {predicate}),
    shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY token) AS share FROM {tokens_sql}),
    winners AS (
        SELECT incident_id, rule_id, scenario_hint, sum(share) AS score, list(token ORDER BY token) AS tokens
        FROM queue JOIN shares ON contains(folded, token)
        GROUP BY incident_id, rule_id, scenario_hint, evidence_count
        QUALIFY row_number() OVER (
            PARTITION BY incident_id ORDER BY round(sum(share), 9) DESC, evidence_count DESC NULLS LAST, rule_id) = 1)
    SELECT * FROM queue LEFT JOIN winners USING (incident_id))"""


def _resolve_argument_sql(expr: str) -> str:
    return f"""CASE WHEN NOT starts_with({expr}, '$') THEN {expr}
                    WHEN {expr} = '$incident.incident_id' THEN incident_id
                    WHEN {expr} = '$incident.narrative' THEN narrative
                    WHEN {expr} = '$incident.indicator_value' THEN indicator_value
                    WHEN {expr} = '$incident.indicator_type' THEN indicator_type
                    WHEN {expr} = '$incident.account_id' THEN account_id END"""


_MATCHES = _matches_sql(
    "status = 'new'", f"(FROM {RULE_TOKENS} WHERE status = 'approved')"
)

RULE_MATCH_AUDIT = f"""
SELECT incident_id, coalesce(rule_id, 'NONE') AS matched_rule_id, scenario_hint, coalesce(score, 0) AS score,
       coalesce(tokens, []) AS matched_tokens
FROM {_MATCHES}"""

PLAN_ARGUMENT_RESOLUTION = f"""
SELECT incident_id, CAST(step_no AS INT) AS step_no, action, arg_name, {_resolve_argument_sql("text")} AS value
FROM {_MATCHES} JOIN {ARGUMENTS} USING (rule_id) WHERE action IN {words(ACTIONS)}"""

TRIAGE_EVIDENCE = f"""
WITH steps AS (
    SELECT rule_id, action AS tool,
           CASE WHEN action LIKE 'get_account%' THEN args ->> 'account_id' ELSE args ->> 'indicator' END AS text
    FROM {LAST_STEPS} WHERE action IN {words(TOOL_PARAMETERS)}),
calls AS (SELECT incident_id, tool, {_resolve_argument_sql("text")} AS argument FROM {_MATCHES} JOIN steps USING (rule_id))
SELECT *, {row_count("tool", "argument")} AS row_count FROM calls"""

TRIAGE_BACKLOG = f"""
WITH decisions AS (
    SELECT rule_id, args ->> 'play' AS recommended_play, coalesce(args ->> 'rationale', '') AS rationale
    FROM {LAST_STEPS} WHERE action = 'recommend_action' AND (args ->> 'play') <> ''),
evidence AS (SELECT incident_id, sum(row_count) AS total FROM ({TRIAGE_EVIDENCE}) GROUP BY incident_id)
SELECT incident_id, account_id, indicator_value, coalesce(rule_id, 'NONE') AS matched_rule_id,
       CASE WHEN rule_id IS NULL THEN 'uncovered' ELSE 'triaged' END AS status, recommended_play, rationale,
       CAST(coalesce(total, 0) AS BIGINT) AS evidence_rows
FROM {_MATCHES} LEFT JOIN decisions USING (rule_id) LEFT JOIN evidence USING (incident_id)"""

TRIAGE_BATCH = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at, incident_id) AS INT) AS position, backlog.*
FROM ({TRIAGE_BACKLOG}) backlog JOIN incidents USING (incident_id) QUALIFY position <= 40"""

TRIAGE_SCHEDULE = f"""
SELECT backlog.* EXCLUDE (evidence_rows),
       CAST((row_number() OVER (ORDER BY created_at, incident_id) + 39) // 40 AS INT) AS run, evidence_rows
FROM ({TRIAGE_BACKLOG}) backlog JOIN incidents USING (incident_id) QUALIFY run <= 3"""

TRIAGE_RESUME = f"""
WITH advised AS (SELECT incident_id, count(*) AS earlier FROM triage_recommendations GROUP BY incident_id)
SELECT incident_id,
       CASE WHEN i.status <> 'new' THEN 'untouched' WHEN earlier > 0 THEN 'recovered' ELSE 'processed' END AS outcome,
       CASE outcome WHEN 'untouched' THEN i.status WHEN 'recovered' THEN 'triaged' ELSE backlog.status END AS status,
       coalesce(earlier, (recommended_play IS NOT NULL)::BIGINT) AS recommendations
FROM incidents i LEFT JOIN advised USING (incident_id) LEFT JOIN ({TRIAGE_BACKLOG}) backlog USING (incident_id)"""

TRIAGE_RESET = """
WITH queue AS (
    SELECT count(*) FILTER (status = 'new') AS waiting, count(*) FILTER (status = 'triaged') AS triaged,
           count(*) FILTER (status = 'uncovered') AS uncovered, count(*) - waiting - triaged - uncovered AS other
    FROM incidents)
SELECT 'runbook_rules' AS item, count(*) AS rows_before, 0 AS rows_after FROM runbook_rules
UNION ALL SELECT 'triage_recommendations', count(*), 0 FROM triage_recommendations
UNION ALL SELECT 'incidents_new', waiting, waiting + triaged + uncovered FROM queue
UNION ALL SELECT 'incidents_triaged', triaged, 0 FROM queue
UNION ALL SELECT 'incidents_uncovered', uncovered, 0 FROM queue
UNION ALL SELECT 'incidents_other', other, other FROM queue"""

_MINED_TOKENS = f"""(
    SELECT scenario_hint AS rule_id, scenario_hint, evidence_count, unnest(string_split(symptom_pattern, ', ')) AS token
    FROM ({MINED_RULES}))"""

CLOSED_LOOP_ACCURACY = f"""
SELECT m.scenario_label, count(rule_id) AS triaged, count(*) - count(rule_id) AS uncovered,
       count(*) FILTER (given.right_play = wanted.right_play) AS correct, {rounded_percent("correct", "triaged")} AS pct
FROM {_matches_sql("status IN ('new', 'triaged', 'uncovered')", _MINED_TOKENS)} m
LEFT JOIN {EXPECTED_PLAYS_SQL} given ON given.scenario_label = m.scenario_hint
LEFT JOIN {EXPECTED_PLAYS_SQL} wanted ON wanted.scenario_label = m.scenario_label
GROUP BY m.scenario_label"""

_SCORED = f"triage_recommendations JOIN incidents USING (incident_id) LEFT JOIN {EXPECTED_PLAYS_SQL} USING (scenario_label)"

ACCURACY_BY_SCENARIO = f"""
SELECT scenario_label, count(*) AS triaged, count(*) FILTER (recommended_play = right_play) AS correct,
       {rounded_percent("correct", "triaged")} AS pct
FROM {_SCORED} GROUP BY scenario_label"""

ACCURACY_BY_RULE = f"""
SELECT matched_rule_id, count(*) AS triaged, count(*) FILTER (recommended_play = right_play) AS correct,
       {rounded_percent("correct", "triaged")} AS pct
FROM {_SCORED} WHERE recommended_by <> 'triage-agent' GROUP BY matched_rule_id"""

PLAY_CONFUSION = f"""
SELECT scenario_label, recommended_play, count(*) AS recommendations,
       coalesce(recommended_play = right_play, false) AS is_expected
FROM {_SCORED} GROUP BY ALL"""

RUNBOOK_CHANGE_IMPACT = f"""
SELECT coalesce(old.rule_id, 'NONE') AS rule_now, coalesce(new.rule_id, 'NONE') AS rule_afterwards,
       count(*) AS incidents
FROM {_MATCHES} old
JOIN {_matches_sql("status = 'new'", f"(FROM {RULE_TOKENS} WHERE status IN ('approved', 'proposed'))")} new
     USING (incident_id)
GROUP BY ALL"""

ACCURACY_GATE = f"""
SELECT count(*) AS triaged, count(*) FILTER (recommended_play = right_play) AS correct,
       coalesce({rounded_percent("correct", "triaged")}, 0) AS pct, pct >= 80 AS passed
FROM {_SCORED} WHERE recommended_by <> 'triage-agent'"""

RECOMMENDATION_CHECKS = f"""
WITH entries AS (
    SELECT recommendation_id, unnest(json_keys(j)) AS tool, unnest(j -> '$.*') AS output
    FROM (SELECT *, {try_parse_json("evidence", "OBJECT")} AS j FROM triage_recommendations)),
filled AS (
    SELECT recommendation_id, list(tool ORDER BY tool) AS tools FROM entries
    WHERE json_array_length(output) > 0 GROUP BY recommendation_id)
SELECT recommendation_id, coalesce(recommended_play IN {words(PLAYS)}, false) AS play_allowed,
       CASE WHEN matched_rule_id IS NOT NULL THEN r.status IS NOT DISTINCT FROM 'approved' END AS rule_approved,
       coalesce(tools, []) AS tools_with_rows,
       play_allowed AND coalesce(rule_approved, true) AND tools IS NOT NULL AS passed
FROM triage_recommendations LEFT JOIN filled USING (recommendation_id)
LEFT JOIN runbook_rules r ON rule_id = matched_rule_id"""

TRIAGE_EVIDENCE_EXPORT = f"""
WITH cited AS MATERIALIZED (
    SELECT tool, argument, count(*) AS recommendations
    FROM ({TRIAGE_EVIDENCE}) JOIN ({TRIAGE_BACKLOG}) USING (incident_id)
    WHERE recommended_play IS NOT NULL GROUP BY ALL),
found AS (
    SELECT tool, argument, 1 AS row_no,
           CASE WHEN argument <> '' AND EXISTS (
                    FROM indicator_intel WHERE argument IN (indicator_value, payload_md5, payload_sha256))
                THEN 'ok' ELSE 'no_results' END AS query_status
    FROM cited WHERE tool = 'enrich_indicator'
    UNION ALL BY NAME
    (SELECT DISTINCT ON (argument) tool, argument, 1 AS row_no, campaign_id,
            (SELECT count(*) FROM indicators x
             WHERE x.campaign_id = i.campaign_id AND x.indicator_value <> i.indicator_value) AS sibling_count
     FROM cited JOIN indicators i ON argument IN (indicator_value, indicator_id)
     WHERE tool = 'pivot_indicator' ORDER BY indicator_id)
    UNION ALL BY NAME
    SELECT 'blast_radius' AS tool, indicator_value AS argument, account_id, risk_band, hits,
           row_number() OVER (PARTITION BY indicator_value ORDER BY hits DESC, account_id NULLS LAST) AS row_no
    FROM ({BLAST_RADIUS})
    UNION ALL BY NAME
    SELECT 'get_account_actions' AS tool, account_id AS argument, action_type, taken_at,
           row_number() OVER (PARTITION BY account_id ORDER BY taken_at DESC NULLS LAST, action_id) AS row_no
    FROM account_actions WHERE account_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'get_account_risk' AS tool, account_id AS argument, 1 AS row_no, account_id, risk_band,
           '***REDACTED***' AS customer_name
    FROM accounts JOIN {LATEST_SCORES} USING (account_id))
SELECT cited.tool, cited.argument, row_no, recommendations, query_status, campaign_id, sibling_count, account_id,
       risk_band, hits, action_type, taken_at, customer_name, CAST(NULL AS INT) AS risk_score
FROM cited LEFT JOIN found ON found.tool = cited.tool AND found.argument IS NOT DISTINCT FROM cited.argument"""
