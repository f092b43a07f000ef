"""Safe views for support staff, which exclude indicator values, case notes, names and scores.

Each is defined once as a SQL template over named tables, and used both as a DataFrame and as a catalog view.
"""

from string import Formatter

from pyspark.sql import DataFrame

from watchfloor.functions.measures import technique_count
from watchfloor.sources.schemas import Tables

# Pseudonymous account label for users who are not authorized to see the customer's identity.
ACCOUNT_LABEL = "concat('Customer-', substring(account_id, 5))"

SAFE_VIEWS = {
    "threat_summary": f"""
        SELECT campaign_id, campaign_name, actor.actor_name, actor.motivation, target_sector, severity, status,
               start_date, end_date, {technique_count("mitre_ttps")} AS technique_count
        FROM {{campaigns}}
        WHERE actor IS NOT NULL""",
    "investigation_summaries": """
        SELECT investigation_id, title, status, severity, summary, opened_at, closed_at
        FROM {investigations}""",
    # The null-safe comparison lets Spark split a skewed account's partition, as in ``operators.joins.lookup_join``.
    "account_action_explanations": f"""
        WITH bands AS (
            SELECT account_id AS scored_account, max_by(risk_band, struct(score_date, score_id)) AS risk_band
            FROM {{account_risk_scores}}
            WHERE account_id IS NOT NULL
            GROUP BY account_id)
        SELECT action_id, {ACCOUNT_LABEL} AS account_label, action_type, reason_summary, taken_at, risk_band
        FROM {{account_actions}} LEFT JOIN bands ON account_id <=> scored_account""",
}


def build_safe_view(tables: Tables, view_name: str) -> DataFrame:
    """Build the named view from ``SAFE_VIEWS`` as a DataFrame over ``tables``."""
    sql_template = SAFE_VIEWS[view_name]
    inputs = {
        table: tables[table]
        for _, table, _, _ in Formatter().parse(sql_template)
        if table
    }
    return next(iter(inputs.values())).sparkSession.sql(sql_template, **inputs)
