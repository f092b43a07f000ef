"""DuckDB SQL equivalents of the runbook queries."""

from watchfloor.functions.duckdb_sql import EXPECTED_PLAYS_SQL, normalize, trim, words
from watchfloor.plans.duckdb_sql import LAST_STEPS, PLAN_VALIDATION, REPAIR_CTES
from watchfloor.runbook.shortlist import SHORTLIST_LENGTH
from watchfloor.vocabulary import INVESTIGATIVE_STEPS, PLAYS, SCENARIOS, SYMPTOMS


def mentions(tokens: tuple[str, ...], *text_exprs: str) -> str:
    """Build a SQL expression for the sorted list of ``tokens`` that occur in any of ``text_exprs``."""
    is_mentioned = " OR ".join(
        f"contains({normalize(text_expr)}, token)" for text_expr in text_exprs
    )
    return f"list_sort([token FOR token IN {words(tokens)} IF {is_mentioned}])"


# One row per rule and distinct token of its symptom pattern.
RULE_TOKENS = f"""(
    SELECT DISTINCT rule_id, status, scenario_hint, evidence_count, {normalize(trim("piece"))} AS token
    FROM (SELECT *, unnest(string_split(symptom_pattern, ',')) AS piece FROM runbook_rules) WHERE token <> '')"""

INVESTIGATION_FEATURES = f"""
SELECT investigation_id, related_account_id, title, severity,
       {mentions(SYMPTOMS, "summary", "detailed_notes")} AS symptoms,
       {mentions(INVESTIGATIVE_STEPS, "summary", "detailed_notes")} AS investigative_steps,
       {mentions(PLAYS, "summary", "detailed_notes")} AS containment_actions,
       CASE WHEN contains(rest, '.') THEN nullif({trim("split_part(rest, '.', 1)")}, '') END AS outcome
FROM (SELECT *, substr(detailed_notes, nullif(strpos(detailed_notes, 'Outcome: '), 0) + 9) AS rest
      FROM investigations)"""

PATTERN_SUPPORT = f"""
SELECT coalesce(array_to_string(symptoms, ','), '') AS symptom_signature,
       coalesce(array_to_string(containment_actions, ','), '') AS containment_signature,
       count(*) AS support, list_sort(list_distinct(list(outcome))) AS outcomes
FROM ({INVESTIGATION_FEATURES}) GROUP BY ALL"""

UNCOVERED_PATTERNS = f"""
SELECT coalesce(array_to_string({mentions(SYMPTOMS, "narrative")}, ','), '') AS symptom_signature, count(*) AS support,
       count(DISTINCT account_id) AS accounts, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM incidents WHERE status = 'uncovered' GROUP BY 1"""

UNLISTED_SYMPTOMS = f"""
WITH pieces AS (
    SELECT *, unnest(regexp_extract_all(lower(narrative), '[a-z0-9_/@.-]+')) AS piece
    FROM incidents WHERE status = 'uncovered')
SELECT regexp_extract(piece, '^([a-z]+(_[a-z]+)+)($|[.]($|[/@.-]))', 1) AS token,
       count(DISTINCT incident_id) AS support, count(DISTINCT account_id) AS accounts,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM pieces WHERE token <> '' AND token NOT IN {words(SYMPTOMS)} GROUP BY token"""

_SCENARIO_VALUES = ", ".join(
    f"('{s.name}', {words(s.symptoms)}, {words(s.tools)}, '{s.play}')"
    for s in SCENARIOS
)

# The mined rules, excluding IDs and plan JSON, which have more than one valid representation.
MINED_RULES = f"""
WITH scored AS (
    SELECT *, len(list_intersect(symptoms, own)) - 0.5 * ('geo_velocity' IN list_intersect(symptoms, own))::INT AS score
    FROM ({INVESTIGATION_FEATURES}) JOIN (VALUES {_SCENARIO_VALUES}) AS s(scenario_hint, own, tools, play)
      ON list_has_any(symptoms, own)
    QUALIFY row_number() OVER (PARTITION BY investigation_id ORDER BY score DESC, scenario_hint) = 1)
SELECT scenario_hint, array_to_string(own, ', ') AS symptom_pattern, tools || ['recommend_action'] AS actions, play,
       CAST(count(*) AS INT) AS evidence_count, avg((play IN containment_actions)::INT) AS confidence,
       'proposed' AS status
FROM scored GROUP BY ALL"""

RULE_SCREENING = f"""
WITH {REPAIR_CTES},
verdicts AS (SELECT rule_id, list(problem ORDER BY problem) AS names FROM problems_left GROUP BY rule_id),
sizes AS (SELECT rule_id, count(*) AS steps, arg_max(action, step_no) AS final FROM kept GROUP BY rule_id)
SELECT rule_id, names IS NULL AS kept, coalesce(names, []) AS problems, CAST(coalesce(steps, 0) AS INT) AS step_count,
       coalesce(final = 'recommend_action', false) AS ends_in_decision
FROM runbook_rules LEFT JOIN verdicts USING (rule_id) LEFT JOIN sizes USING (rule_id)"""

REVIEW_QUEUE = """
SELECT CAST(row_number() OVER (ORDER BY confidence DESC NULLS LAST, created_at DESC, rule_id) AS INT) AS position,
       * EXCLUDE (status, reviewed_by, reviewed_at)
FROM runbook_rules WHERE status = 'proposed'"""

RULE_BACKTEST = f"""
WITH texts AS MATERIALIZED (SELECT incident_id, scenario_label, {normalize("narrative")} AS text FROM incidents),
firings AS (
    SELECT DISTINCT rule_id, incident_id, scenario_label FROM {RULE_TOKENS} JOIN texts ON contains(text, token)),
plays AS (SELECT rule_id, args ->> 'play' AS play FROM {LAST_STEPS} WHERE action = 'recommend_action')
SELECT rule_id, play, count(incident_id) AS fired, count(right_play) AS labelled,
       count(*) FILTER (play = right_play) AS correct, correct / nullif(labelled, 0) AS "precision"
FROM runbook_rules LEFT JOIN plays USING (rule_id) LEFT JOIN firings USING (rule_id)
LEFT JOIN {EXPECTED_PLAYS_SQL} USING (scenario_label)
WHERE status = 'proposed' GROUP BY rule_id, play"""

# One iteration of greedy set cover: select the highest-scoring rule, then remove the incidents it covers.
_PICK_CTE_TEMPLATE = """
pick_{0} AS MATERIALIZED (
    SELECT {1} AS position, rule_id, play, count(*) AS recovered, count(*) FILTER (play = right_play) AS correct,
           count(*) FILTER (play <> right_play) AS wrong, at_risk
    FROM open_{0} GROUP BY rule_id, play, at_risk HAVING recovered - 2 * wrong - at_risk > 0
    ORDER BY recovered - 2 * wrong - at_risk DESC, rule_id LIMIT 1),
open_{1} AS MATERIALIZED (FROM open_{0} ANTI JOIN (FROM open_{0} SEMI JOIN pick_{0} USING (rule_id)) USING (number))"""


def _greedy_cover_sql(active_filter: str, candidate_filter: str) -> str:
    """Build a greedy set cover query: pick ``candidate_filter`` rules for incidents ``active_filter`` rules miss."""
    return f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, right_play, {normalize("narrative")} AS text
        FROM incidents LEFT JOIN {EXPECTED_PLAYS_SQL} USING (scenario_label)),
    plays AS (SELECT rule_id, args ->> 'play' AS play FROM {LAST_STEPS} WHERE action = 'recommend_action'),
    firings AS MATERIALIZED (
        SELECT DISTINCT rule_id, status, play, number, right_play,
               bool_or({active_filter}) OVER (PARTITION BY number) AS taken,
               bool_or({active_filter}) OVER (PARTITION BY number, play) AS is_bid
        FROM {RULE_TOKENS} LEFT JOIN plays USING (rule_id) JOIN texts ON contains(text, token)),
    open_0 AS MATERIALIZED (
        SELECT *, count(*) FILTER (taken AND play <> right_play AND NOT is_bid) OVER (PARTITION BY rule_id) AS at_risk
        FROM firings ANTI JOIN ({PLAN_VALIDATION}) USING (rule_id)
        WHERE {candidate_filter} AND play IS NOT NULL QUALIFY NOT taken),
    {",".join(_PICK_CTE_TEMPLATE.format(step, step + 1) for step in range(SHORTLIST_LENGTH))}
    {" UNION ALL ".join(f"SELECT * FROM pick_{step}" for step in range(SHORTLIST_LENGTH))}"""


REVIEW_SHORTLIST = _greedy_cover_sql("status = 'approved'", "status = 'proposed'")

RUNBOOK_CONSOLIDATION = f"""
SELECT position, rule_id, play, recovered, correct, wrong, at_risk,
       CASE WHEN status = 'proposed' THEN 'approve' WHEN position > 0 THEN 'keep' ELSE 'withdraw' END AS advice
FROM runbook_rules LEFT JOIN ({_greedy_cover_sql("false", "status IN ('approved', 'proposed')")}) USING (rule_id)
WHERE status = 'approved' OR position > 0"""

RULE_TOKEN_COVERAGE = f"""
WITH holders AS (
    SELECT token, count(*) AS rules, count(*) FILTER (status = 'approved') AS approved FROM {RULE_TOKENS} GROUP BY ALL),
texts AS MATERIALIZED (SELECT row_number() OVER () AS number, status, {normalize("narrative")} AS text FROM incidents),
hits AS (
    SELECT token, status, count(*) OVER (PARTITION BY number) AS found FROM holders JOIN texts ON contains(text, token))
SELECT token, rules, approved, count(found) AS incidents, count(*) FILTER (status = 'uncovered') AS uncovered,
       count(*) FILTER (found = 1) AS alone
FROM holders LEFT JOIN hits USING (token) GROUP BY ALL"""

RUNBOOK_APPROVE_ALL = """
SELECT rule_id, scenario_hint, status, reviewed_by, reviewed_at FROM runbook_rules WHERE status <> 'proposed'
UNION ALL
SELECT rule_id, scenario_hint, 'approved', 'lead@soc.example', TIMESTAMPTZ '2026-06-11 12:00:00+00'
FROM runbook_rules WHERE status = 'proposed'"""
