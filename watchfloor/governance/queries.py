"""Governed reads, safe views and audits over a directory of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from watchfloor.governance import audits
from watchfloor.governance.classification import audit_sensitive_columns
from watchfloor.governance.policy import GUEST, SERVICE, Policy
from watchfloor.governance.redaction import publish_redacted
from watchfloor.governance.views import build_safe_view
from watchfloor.operators.ordered import top_n
from watchfloor.sources.schemas import Tables
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.accounts import get_account_risk, latest_scores

# One user per access type: a member of the privileged group, an extra user and an unprivileged user.
EXAMPLE_POLICY = Policy(
    privileged_group="soc",
    extra_users=" ben@soc.example, ",
    memberships={
        "ana@soc.example": ["soc"],
        "ben@soc.example": [],
        "cy@soc.example": ["support"],
    },
)

# Predicates that match a substantial fraction of each column's unmasked values.
MASK_PROBES = {
    "customer_name": "contains(customer_name, ' ')",
    "email": "contains(email, '@')",
    "segment": "segment = 'Enterprise'",
    "risk_score": "risk_score >= 70",
    "risk_band": "risk_band = 'high'",
}


def masked_account_read(
    spark: SparkSession, sf_dir: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Run the same account query as each of the policy's users. Masking is transparent to the query."""
    results = (
        _join_accounts_with_risk(
            Warehouse.reading(spark, sf_dir, policy.caller(user)), "left"
        ).select(lit(user).alias("caller"), "*")
        for user in policy.memberships
    )
    return reduce(DataFrame.unionByName, results)


def masked_risk_report(spark: SparkSession, sf_dir: str, limit: int = 10) -> DataFrame:
    """Return the top accounts by risk band in descending lexicographic order, masked for an unprivileged caller."""
    accounts = get_account_risk(Warehouse.reading(spark, sf_dir, GUEST)).drop(
        "top_signal"
    )
    return top_n(accounts, [desc_nulls_last("risk_band"), "account_id"], limit)


def mask_differential(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit masking by comparing values and filter matches between a privileged and an unprivileged caller."""
    member_df, outsider_df = (
        _join_accounts_with_risk(Warehouse.reading(spark, sf_dir, caller), "inner")
        for caller in (SERVICE, GUEST)
    )
    return audits.compare_caller_results(
        member_df, outsider_df, "account_id", MASK_PROBES
    )


def column_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the classification, masking status and non-null count of each sensitive column."""
    return audit_sensitive_columns(Warehouse.reading(spark, sf_dir))


def evidence_redaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a copy of the recommendations with names, emails and scores redacted from the evidence."""
    return publish_redacted(Warehouse.trial(spark, sf_dir)).selectExpr(
        "recommendation_id",
        "readable",
        "evidence AS redacted_evidence",
        "texts_masked",
        "scores_masked",
    )


def threat_summary_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return campaigns with their actor and technique count, excluding indicator values and sources."""
    return build_safe_view(Warehouse.reading(spark, sf_dir, GUEST), "threat_summary")


def investigation_summaries_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return investigation outcomes, excluding notes, methods, analysts and accounts."""
    return build_safe_view(
        Warehouse.reading(spark, sf_dir, GUEST), "investigation_summaries"
    )


def action_explanations_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reason for each account action, with a label and risk band in place of the name and score."""
    return build_safe_view(
        Warehouse.reading(spark, sf_dir, GUEST), "account_action_explanations"
    )


def relation_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report null keys, orphan rows and fan-out for the six relations that analysts use in joins."""
    return audits.check_referential_integrity(Warehouse.reading(spark, sf_dir))


def risk_band_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clamp each risk score, recompute its band and flag mismatches with the stored band."""
    return audits.audit_risk_bands(
        Warehouse.reading(spark, sf_dir)["account_risk_scores"]
    )


def _join_accounts_with_risk(tables: Tables, how: str) -> DataFrame:
    scores = latest_scores(tables["account_risk_scores"], "risk_score", "risk_band")
    accounts = tables["accounts"].selectExpr(
        "account_id", "customer_name", "email", "segment"
    )
    return accounts.join(scores, "account_id", how)
