"""DuckDB SQL equivalents of the plan queries."""

from watchfloor.functions.duckdb_sql import try_parse_json, words
from watchfloor.vocabulary import ACTIONS, PLAYS

# One row per element of each rule's plan.
STEPS = f"""(
    SELECT *, json_type(step) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
           CASE WHEN json_type(step, '$.action') = 'VARCHAR' THEN step ->> 'action' END AS action,
           CASE WHEN json_type(step, '$.when') = 'VARCHAR' THEN step ->> 'when' END AS condition,
           CASE WHEN json_type(step, '$.args') = 'OBJECT' THEN step -> 'args' END AS args,
           coalesce(args IS NULL AND CAST(step -> 'args' AS VARCHAR) NOT IN ('null', 'false', '0', '0.0', '""', '[]'),
                    false) AS bad_args
    FROM (SELECT rule_id, generate_subscripts(elements, 1) - 1 AS step_no, unnest(elements) AS step
          FROM (SELECT rule_id, {try_parse_json("action_plan", "ARRAY")} -> '$[*]' AS elements FROM runbook_rules)))"""

# One row per step and argument.
ARGUMENTS = f"""(
    SELECT rule_id, step_no, action, unnest(json_keys(args)) AS arg_name, unnest(args ->> '$.*') AS text
    FROM {STEPS})"""

_IS_UNRESOLVABLE = """starts_with(text, '$') AND NOT starts_with(text, '$steps.')
    AND NOT regexp_full_match(text, '[$]incident[.](indicator_value|account_id|indicator_type|incident_id)')"""

PLAN_STEPS = f"""
SELECT rule_id, CAST(step_no AS INT) AS step_no, is_object, action, condition, list_sort(json_keys(args)) AS arg_names,
       first(action) OVER (PARTITION BY rule_id ORDER BY step_no DESC) IS NOT DISTINCT FROM 'recommend_action'
           AS ends_in_decision
FROM {STEPS}"""

PLAN_VALIDATION = f"""
WITH checked AS (
    SELECT *, CASE WHEN NOT is_object THEN 'not_an_object'
                   WHEN coalesce(action, '') NOT IN {words(ACTIONS)} THEN 'unknown_action'
                   WHEN bad_args THEN 'args_not_an_object' END AS fatal
    FROM {STEPS})
SELECT rule_id, CAST(step_no AS INT) AS step_no, problem, arg_name FROM (
    SELECT rule_id, step_no, fatal AS problem, CAST(NULL AS VARCHAR) AS arg_name FROM checked WHERE fatal IS NOT NULL
    UNION ALL
    SELECT rule_id, NULL, 'empty_plan', NULL FROM runbook_rules ANTI JOIN checked USING (rule_id)
    UNION ALL
    SELECT rule_id, step_no, 'unresolvable_ref', arg_name FROM checked JOIN {ARGUMENTS} USING (rule_id, step_no)
    WHERE fatal IS NULL AND {_IS_UNRESOLVABLE}
    UNION ALL
    SELECT rule_id, step_no, 'play_not_allowed', NULL FROM checked
    WHERE fatal IS NULL AND action = 'recommend_action' AND coalesce(args ->> 'play', '') NOT IN {words(PLAYS)})"""

# CTEs for the unrepairable plans, and for the repaired steps and arguments of all other plans.
REPAIR_CTES = f"""
known AS (SELECT * FROM {STEPS} WHERE action IN {words(ACTIONS)}),
hopeless AS (SELECT DISTINCT rule_id FROM known WHERE bad_args),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY step_no) - 1 AS new_no
    FROM known ANTI JOIN hopeless USING (rule_id)),
repaired AS (
    SELECT rule_id, step_no, arg_name,
           CASE text WHEN '$incident.indicator' THEN '$incident.indicator_value'
                     WHEN '$incident.account' THEN '$incident.account_id'
                     WHEN '$incident.id' THEN '$incident.incident_id' ELSE coalesce(text, 'null') END AS text
    FROM {ARGUMENTS} SEMI JOIN kept USING (rule_id, step_no)
    WHERE CASE WHEN action = 'recommend_action' THEN arg_name IN ('play', 'rationale')
               ELSE arg_name NOT IN ('indicator', 'account_id') END
    UNION ALL
    SELECT rule_id, step_no, 'account_id', '$incident.account_id' FROM kept WHERE action LIKE 'get_account%'
    UNION ALL
    SELECT rule_id, step_no, 'indicator', '$incident.indicator_value' FROM kept
    WHERE action IN ('enrich_indicator', 'pivot_indicator', 'blast_radius')),
problems_left AS (
    SELECT rule_id, 'unresolvable_ref' AS problem FROM repaired WHERE {_IS_UNRESOLVABLE}
    UNION
    SELECT rule_id, 'play_not_allowed' FROM kept
    WHERE action = 'recommend_action' AND coalesce(args ->> 'play', '') NOT IN {words(PLAYS)}
    UNION
    SELECT rule_id, 'args_not_an_object' FROM hopeless
    UNION
    SELECT rule_id, 'empty_plan' FROM runbook_rules ANTI JOIN known USING (rule_id))"""

PLAN_REPAIR = f"""
WITH {REPAIR_CTES}
SELECT rule_id, CAST(new_no AS INT) AS step_no, action,
       coalesce((SELECT list(arg_name || '=' || text ORDER BY arg_name) FROM repaired r
                 WHERE r.rule_id = kept.rule_id AND r.step_no = kept.step_no), []) AS args,
       nullif(condition, '') AS condition
FROM kept"""

# The last step for each action in each plan.
LAST_STEPS = (
    f"(SELECT DISTINCT ON (rule_id, action) * FROM {STEPS} ORDER BY step_no DESC)"
)
