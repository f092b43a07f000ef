"""DuckDB SQL reference implementations of the analytics reports."""

from watchfloor.functions.duckdb_sql import LATEST_SCORES
from watchfloor.governance.duckdb_sql import ACTION_EXPLANATIONS_VIEW

LATEST_RISK_SCORES = f"SELECT account_id, * EXCLUDE (account_id) FROM {LATEST_SCORES}"

TOP_RISK_ACCOUNTS = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, account_id) AS INT) AS position,
       account_id, customer_name, segment, risk_score, risk_band, top_signal
FROM accounts JOIN {LATEST_SCORES} USING (account_id) QUALIFY position <= 10"""

CUSTOMER_ACTION_HISTORY = f"""
SELECT row_number() OVER (ORDER BY taken_at DESC NULLS LAST, action_id) AS position,
       account_label, action_type, reason_summary, risk_band, taken_at
FROM ({ACTION_EXPLANATIONS_VIEW}) WHERE account_label = 'Customer-001024'"""

COMMON_ACTIONS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, action_type NULLS LAST) AS INT) AS position,
       action_type, count(*) AS actions
FROM account_actions GROUP BY action_type"""

ACCOUNT_SIGNAL_HISTORY = """
SELECT row_number() OVER (ORDER BY observed_at DESC NULLS LAST, signal_id) AS position,
       * EXCLUDE (signal_id, account_id)
FROM risk_signals WHERE account_id = 'ACC-001024'"""

MONTHLY_RISK_TREND = """
SELECT CAST(date_trunc('month', score_date) AS DATE) AS score_month, segment, count(*) AS scores,
       count(DISTINCT account_id) AS accounts, count(*) FILTER (risk_band IN ('high', 'critical')) AS high_scores,
       avg(risk_score) AS avg_score
FROM (SELECT DISTINCT * FROM account_risk_scores) LEFT JOIN accounts USING (account_id)
WHERE score_date IS NOT NULL GROUP BY ALL"""

UNACTIONED_HIGH_RISK = f"""
SELECT account_id, risk_band, top_signal,
       (SELECT max(taken_at) FROM account_actions x WHERE x.account_id = a.account_id) AS last_action_at,
       (SELECT count(*) FROM incidents x WHERE x.account_id = a.account_id AND x.status = 'new') AS open_incidents
FROM accounts a JOIN {LATEST_SCORES} USING (account_id)
WHERE risk_band IN ('high', 'critical') AND NOT EXISTS (
    SELECT 1 FROM account_actions x
    WHERE x.account_id = a.account_id AND taken_at >= TIMESTAMPTZ '2026-05-12 00:00:00+00')"""

RECENT_INVESTIGATIONS = """
SELECT CAST(row_number() OVER (ORDER BY opened_at DESC NULLS LAST, investigation_id) AS INT) AS position,
       investigation_id, title, severity, status, summary, opened_at
FROM investigations QUALIFY position <= 20"""

ACTIVE_SEVERE_CAMPAIGNS = """
SELECT CAST(row_number() OVER (ORDER BY severity DESC, campaign_id) AS INT) AS position,
       campaign_name, actor.actor_name, target_sector, severity, status
FROM campaigns WHERE actor IS NOT NULL AND status = 'active' AND severity IN ('high', 'critical')"""

ACTORS_BY_SECTOR = """
SELECT DISTINCT actor.actor_name, actor.sophistication, actor.motivation, campaign_name, severity
FROM campaigns WHERE target_sector = 'Financial Services' AND actor.is_active"""

SECTOR_THREAT_MEASURES = """
SELECT target_sector, count(*) AS campaigns,
       count(*) FILTER (status = 'active' AND severity IN ('high', 'critical')) AS severe_active_campaigns,
       count(DISTINCT actor_id) FILTER (actor.is_active) AS active_actors,
       avg(length(mitre_ttps) - length(replace(mitre_ttps, ';', '')) + 1) AS avg_techniques,
       CAST(sum((SELECT count(*) FROM indicators i WHERE i.campaign_id = c.campaign_id AND i.is_active)) AS BIGINT)
           AS active_indicators
FROM campaigns c GROUP BY target_sector"""

CAMPAIGN_EXPOSURE = f"""
SELECT campaign_id, actor.actor_name, count(DISTINCT indicator_value) AS indicator_values,
       count(incident_id) AS incidents, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (risk_band IN ('high', 'critical')) AS high_risk_accounts,
       max(created_at) AS last_seen
FROM campaigns LEFT JOIN (SELECT DISTINCT campaign_id, indicator_value FROM indicators) USING (campaign_id)
LEFT JOIN incidents USING (indicator_value) LEFT JOIN {LATEST_SCORES} USING (account_id)
GROUP BY ALL"""

BLAST_RADIUS_MULTI_HOP = """
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT account_id, indicator_value FROM incidents WHERE account_id IS NOT NULL AND indicator_value <> ''),
reached(account_id, hops) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 1 FROM pairs
    WHERE indicator_value IN (SELECT indicator_value FROM indicator_intel WHERE url_status = 'online')
    UNION ALL
    SELECT DISTINCT pairs.account_id, hops + 1
    FROM (SELECT DISTINCT indicator_value, hops FROM reached JOIN pairs USING (account_id))
    JOIN pairs USING (indicator_value)
    WHERE pairs.account_id NOT IN (SELECT account_id FROM recurring.reached))
SELECT * FROM reached"""

RISK_AT_INCIDENT_TIME = f"""
SELECT DISTINCT ON (incident_id) incident_id, earlier.score_date AS score_date_then,
       earlier.risk_score AS risk_score_then, earlier.risk_band AS risk_band_then,
       latest.risk_score AS risk_score_now, latest.risk_band AS risk_band_now
FROM incidents i
LEFT JOIN account_risk_scores earlier
       ON earlier.account_id = i.account_id AND earlier.score_date <= CAST(make_timestamp(epoch_us(created_at)) AS DATE)
LEFT JOIN {LATEST_SCORES} latest ON latest.account_id = i.account_id
ORDER BY earlier.score_date DESC, earlier.score_id DESC"""

SIGNALS_BEFORE_INCIDENT = """
SELECT incident_id, count(DISTINCT signal_id) AS signals,
       count(DISTINCT signal_id) FILTER (isfinite(signal_value) AND signal_value >= 0.8) AS strong_signals,
       max(observed_at) AS last_signal_at
FROM incidents i LEFT JOIN risk_signals s
  ON s.account_id = i.account_id AND epoch_us(created_at) - epoch_us(observed_at) BETWEEN 0 AND 86399999999
GROUP BY incident_id"""

RECOMMENDATION_FOLLOW_THROUGH = """
SELECT DISTINCT ON (recommendation_id) recommendation_id, action_id IS NOT NULL AS followed, action_id,
       (epoch_us(taken_at) - epoch_us(recommended_at)) // 1000000 AS delay_seconds
FROM triage_recommendations r LEFT JOIN account_actions a
  ON a.account_id = r.account_id AND action_type = recommended_play
 AND epoch_us(taken_at) - epoch_us(recommended_at) BETWEEN 0 AND 604800000000
ORDER BY taken_at, action_id"""

# Exact counts that the HyperLogLog sketches in ``indicator_reach_approx`` approximate.
EXACT_INDICATOR_REACH = """
SELECT indicator_value, CAST(date_trunc('month', make_timestamp(epoch_us(created_at))) AS DATE) AS month,
       count(*) AS incidents, count(DISTINCT account_id) AS accounts
FROM incidents WHERE indicator_value IS NOT NULL GROUP BY GROUPING SETS ((1, 2), (1))"""

ACTOR_FOOTPRINT = """
WITH actors AS (
    (SELECT DISTINCT ON (actor_id) actor_id, actor.actor_name, actor.is_active FROM campaigns
     WHERE actor_id IS NOT NULL AND actor IS NOT NULL ORDER BY campaign_id)
    UNION ALL SELECT NULL, NULL, NULL),
led AS (SELECT campaign_id, a.actor_id AS who FROM campaigns c LEFT JOIN actors a ON a.actor_id = c.actor_id),
owned AS (SELECT * FROM indicators LEFT JOIN led USING (campaign_id))
SELECT actor_id, actor_name, actors.is_active,
       (SELECT count(*) FROM led WHERE who IS NOT DISTINCT FROM actor_id) AS campaigns,
       count(indicator_id) AS indicators, count(DISTINCT indicator_value) AS indicator_values,
       CASE WHEN actor_id IS NOT NULL THEN count(DISTINCT indicator_value) FILTER (
           EXISTS (FROM owned x WHERE x.indicator_value = o.indicator_value AND x.who <> o.who)) END AS shared_values,
       max(last_seen) AS last_seen
FROM actors LEFT JOIN owned o ON who IS NOT DISTINCT FROM actor_id GROUP BY 1, 2, 3"""

ACCOUNT_ACTIVITY_PROFILE = """
SELECT a.account_id, segment, signals,
       (SELECT signal_type FROM risk_signals x WHERE x.account_id = a.account_id AND signal_type IS NOT NULL
        GROUP BY signal_type ORDER BY count(DISTINCT signal_id) DESC, signal_type LIMIT 1) AS main_signal,
       last_signal_at, scores, min_score, max_score, actions, last_action_at, cases AS investigations,
       last_investigation_at
FROM accounts a,
     (SELECT count(DISTINCT signal_id) AS signals, max(observed_at) AS last_signal_at
      FROM risk_signals x WHERE x.account_id = a.account_id),
     (SELECT count(DISTINCT score_id) AS scores, min(risk_score) AS min_score, max(risk_score) AS max_score
      FROM account_risk_scores x WHERE x.account_id = a.account_id),
     (SELECT count(DISTINCT action_id) AS actions, max(taken_at) AS last_action_at
      FROM account_actions x WHERE x.account_id = a.account_id),
     (SELECT count(*) AS cases, max(opened_at) AS last_investigation_at
      FROM investigations WHERE related_account_id = a.account_id)"""

NARRATIVE_INDICATOR_SWEEP = r"""
WITH words AS (SELECT *, rtrim(unnest(regexp_extract_all(narrative, '[^ \t-\r]+')), '.,;') AS word FROM incidents)
SELECT incident_id, word AS indicator_value, account_id, indicator_id, known.indicator_type, campaign_id,
       count(*) AS mentions, word IS NOT DISTINCT FROM words.indicator_value AS recorded
FROM words JOIN (SELECT DISTINCT ON (indicator_value) * FROM indicators ORDER BY indicator_id) known
  ON known.indicator_value = word AND word <> ''
GROUP BY ALL"""

ALERT_EPISODES = """
WITH marked AS (
    SELECT *, (account_id <> '' AND indicator_value <> ''
               AND epoch_us(created_at) - epoch_us(lag(created_at) OVER w) <= 86400000000) IS NOT TRUE AS opens
    FROM incidents WINDOW w AS (PARTITION BY account_id, indicator_value ORDER BY created_at, incident_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id, indicator_value ORDER BY created_at, incident_id) AS n
    FROM marked)
SELECT incident_id, first(incident_id) OVER w AS episode_id, row_number() OVER w AS position,
       count(*) OVER w AS episode_incidents, count(*) FILTER (status = 'new') OVER w AS episode_open,
       min(created_at) OVER w AS started_at, max(created_at) OVER w AS ended_at
FROM numbered
WINDOW w AS (PARTITION BY account_id, indicator_value, n ORDER BY created_at, incident_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

RISK_BAND_PERIODS = """
WITH days AS (
    SELECT DISTINCT ON (account_id, score_date) * FROM account_risk_scores
    WHERE account_id IS NOT NULL AND score_date IS NOT NULL ORDER BY score_id DESC),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY score_date)
              - row_number() OVER (PARTITION BY account_id, risk_band ORDER BY score_date) AS run
    FROM days),
periods AS (
    SELECT account_id, risk_band, min(score_date) AS valid_from, count(*) AS scored_days,
           ['low', 'medium', 'high', 'critical'] AS bands
    FROM runs GROUP BY account_id, risk_band, run)
SELECT account_id, valid_from, lead(valid_from) OVER w AS valid_to, risk_band, lag(risk_band) OVER w AS previous_band,
       scored_days, (list_position(bands, risk_band) > list_position(bands, previous_band)) IS TRUE AS escalated
FROM periods WINDOW w AS (PARTITION BY account_id ORDER BY valid_from)"""

SIGNAL_RESPONSE_MATRIX = """
WITH members AS MATERIALIZED (
    SELECT account_id, segment, signal_type, action_type,
           dense_rank() OVER (ORDER BY segment, signal_type, action_type) AS cell
    FROM accounts
    LEFT JOIN (SELECT DISTINCT account_id, signal_type FROM risk_signals) USING (account_id)
    LEFT JOIN (SELECT DISTINCT account_id, action_type FROM account_actions) USING (account_id)),
signals AS (
    SELECT cell, count(*) AS n, avg(signal_value) FILTER (isfinite(signal_value)) AS mean_signal_value
    FROM members m JOIN (SELECT DISTINCT * FROM risk_signals) s
         ON s.account_id = m.account_id AND s.signal_type IS NOT DISTINCT FROM m.signal_type
    GROUP BY cell),
actions AS (
    SELECT cell, count(DISTINCT action_id) AS n
    FROM members m JOIN account_actions a
         ON a.account_id = m.account_id AND a.action_type IS NOT DISTINCT FROM m.action_type
    GROUP BY cell),
cases AS (SELECT cell, count(*) AS n FROM members JOIN investigations ON related_account_id = account_id GROUP BY cell)
SELECT segment, signal_type, action_type, accounts, coalesce(signals.n, 0) AS signals, mean_signal_value,
       coalesce(actions.n, 0) AS actions, coalesce(cases.n, 0) AS investigations
FROM (SELECT cell, segment, signal_type, action_type, count(*) AS accounts FROM members GROUP BY ALL)
LEFT JOIN signals USING (cell) LEFT JOIN actions USING (cell) LEFT JOIN cases USING (cell)"""

HIGH_RISK_RESPONSE = """
WITH members AS MATERIALIZED (
    SELECT account_id, CAST(date_trunc('month', score_date) AS DATE) AS score_month, segment,
           count(DISTINCT score_id) AS scores, dense_rank() OVER (ORDER BY score_month, segment) AS cell
    FROM accounts JOIN account_risk_scores USING (account_id) WHERE risk_band IN ('high', 'critical')
    GROUP BY account_id, score_month, segment),
acted AS (
    SELECT cell, count(DISTINCT account_actions.account_id) AS actioned_accounts, count(DISTINCT action_id) AS actions
    FROM members LEFT JOIN account_actions USING (account_id) GROUP BY cell),
cases AS (
    SELECT cell, count(DISTINCT analyst) AS analysts
    FROM members LEFT JOIN investigations ON related_account_id = account_id GROUP BY cell)
SELECT * EXCLUDE (cell)
FROM (SELECT cell, score_month, segment, count(*) AS accounts, CAST(sum(scores) AS BIGINT) AS high_scores
      FROM members GROUP BY ALL)
JOIN acted USING (cell) JOIN cases USING (cell)"""

LIVE_THREAT_LANDSCAPE = """
WITH actors AS (
    SELECT DISTINCT ON (actor_id) actor_id, actor.origin_region, actor.is_active FROM campaigns
    WHERE actor_id IS NOT NULL AND actor IS NOT NULL ORDER BY campaign_id),
live AS (SELECT campaign_id, list(indicator_value) AS found FROM indicators WHERE is_active GROUP BY campaign_id)
SELECT origin_region, target_sector, count(DISTINCT actor_id) AS actors, count(*) AS campaigns,
       count(*) FILTER (status = 'active' AND severity IN ('high', 'critical')) AS severe_active_campaigns,
       avg(len(string_split(mitre_ttps, ';'))) AS mean_techniques,
       len(list_distinct(flatten(list(found)))) AS live_values
FROM campaigns JOIN actors USING (actor_id) JOIN live USING (campaign_id)
WHERE is_active GROUP BY origin_region, target_sector"""
