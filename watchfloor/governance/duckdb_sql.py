"""Reference implementations of the governance queries in DuckDB SQL."""

from watchfloor.functions.duckdb_sql import LATEST_SCORES

MASKED_ACCOUNT_READ = f"""
SELECT caller, account_id,
       CASE WHEN privileged THEN customer_name ELSE '***REDACTED***' END AS customer_name,
       CASE WHEN privileged THEN email ELSE '***REDACTED***' END AS email,
       segment, CASE WHEN privileged THEN risk_score END AS risk_score, risk_band
FROM (SELECT *, unnest(['ana@soc.example', 'ben@soc.example', 'cy@soc.example']) AS caller,
             unnest([true, true, false]) AS privileged
      FROM accounts)
LEFT JOIN {LATEST_SCORES} USING (account_id)"""

MASKED_RISK_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_band DESC NULLS LAST, account_id) AS INT) AS position, account_id,
       '***REDACTED***' AS customer_name, segment, CAST(NULL AS INT) AS risk_score, risk_band
FROM accounts JOIN {LATEST_SCORES} USING (account_id) QUALIFY position <= 10"""

MASK_DIFFERENTIAL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count(*) AS cells,
               count(*) FILTER ({column} IS DISTINCT FROM {masked_expr}) AS differing,
               count(*) FILTER ({column} {predicate}) AS member_hits, count(*) FILTER ({masked_expr} {predicate}) AS outsider_hits
        FROM accounts JOIN {LATEST_SCORES} USING (account_id)"""
    for column, masked_expr, predicate in (
        ("customer_name", "'***REDACTED***'", "LIKE '% %'"),
        ("email", "'***REDACTED***'", "LIKE '%@%'"),
        ("segment", "segment", "= 'Enterprise'"),
        ("risk_score", "NULL", ">= 70"),
        ("risk_band", "risk_band", "= 'high'"),
    )
)

COLUMN_CLASSIFICATION = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{level}' AS classification, {is_masked} AS masked,
               count({column}) AS filled_values FROM {table}"""
    for table, column, level, is_masked in (
        ("accounts", "customer_name", "confidential", True),
        ("accounts", "email", "confidential", True),
        ("account_risk_scores", "risk_score", "internal", True),
        ("risk_signals", "signal_value", "internal", False),
        ("indicators", "source", "internal", False),
        ("investigations", "detailed_notes", "restricted", False),
        ("investigations", "source_methods", "restricted", False),
    )
)

THREAT_SUMMARY_VIEW = """
SELECT campaign_id, campaign_name, actor.actor_name, actor.motivation, target_sector, severity, status, start_date,
       end_date, CAST(length(mitre_ttps) - length(replace(mitre_ttps, ';', '')) + 1 AS INT) AS technique_count
FROM campaigns WHERE actor IS NOT NULL"""

INVESTIGATION_SUMMARIES_VIEW = """
SELECT investigation_id, title, status, severity, summary, opened_at, closed_at FROM investigations"""

ACTION_EXPLANATIONS_VIEW = f"""
SELECT action_id, 'Customer-' || account_id[5:] AS account_label, action_type, reason_summary, taken_at, risk_band
FROM account_actions LEFT JOIN {LATEST_SCORES} USING (account_id)"""

_IN_ACCOUNTS = "IN (SELECT account_id FROM accounts)"

RELATION_INTEGRITY = "\nUNION ALL\n".join(
    f"""SELECT '{child_table}' AS child_table, count(*) AS child_rows, count(*) - count(k) AS null_keys,
               count(k) FILTER (NOT found) AS orphan_rows, count(k) FILTER (found) AS matched_rows,
               coalesce(max(siblings) FILTER (found), 0) AS max_children
        FROM (SELECT *, count(k) OVER (PARTITION BY k, found) AS siblings
              FROM (SELECT {foreign_key} AS k, {has_parent} AS found FROM {child_table}))"""
    for child_table, foreign_key, has_parent in (
        (
            "indicators",
            "campaign_id",
            "campaign_id IN (SELECT campaign_id FROM campaigns)",
        ),
        ("account_risk_scores", "account_id", f"account_id {_IN_ACCOUNTS}"),
        ("risk_signals", "account_id", f"account_id {_IN_ACCOUNTS}"),
        ("account_actions", "account_id", f"account_id {_IN_ACCOUNTS}"),
        ("investigations", "related_account_id", f"related_account_id {_IN_ACCOUNTS}"),
        ("campaigns", "actor_id", "actor IS NOT NULL"),
    )
)

RISK_BAND_AUDIT = """
SELECT DISTINCT score_id,
       CASE WHEN risk_score IS NOT NULL THEN greatest(0, least(100, risk_score)) END AS clamped_score,
       CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 70 THEN 'high'
            WHEN risk_score >= 40 THEN 'medium' WHEN risk_score < 40 THEN 'low' END AS computed_band,
       risk_band AS stored_band, computed_band IS NOT DISTINCT FROM risk_band AS agrees
FROM account_risk_scores"""
