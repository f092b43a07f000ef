"""Analyst-facing queries over the triage results in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from watchfloor.cases import files
from watchfloor.cases.evidence import explode_evidence_cells
from watchfloor.governance.policy import GUEST
from watchfloor.operators.ordered import top_n
from watchfloor.sources.warehouse import Warehouse


def recent_recommendations(
    spark: SparkSession, sf_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most recent recommendations for the analyst feed."""
    recommendations = Warehouse.reading(spark, sf_dir)["triage_recommendations"]
    display_df = recommendations.drop("evidence", "evidence_calls", "recommended_by")
    return top_n(
        display_df, [desc_nulls_last("recommended_at"), "recommendation_id"], limit
    )


def latest_recommendation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest recommendation per incident, with its evidence tools and evidence row count."""
    # Summarise first to keep the evidence, by far the widest column, out of the shuffle.
    summary_df = files.with_evidence_summary(
        Warehouse.reading(spark, sf_dir)["triage_recommendations"]
    )
    return files.get_latest_recommendations(
        summary_df, "evidence_tools", "int(evidence_rows) AS evidence_rows"
    )


def account_risk_card(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's current risk card, masked for an unprivileged caller."""
    return files.build_risk_cards(Warehouse.reading(spark, sf_dir, GUEST))


def incident_drill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each incident's case file: latest recommendation, feed verdict and current account risk."""
    return files.build_case_files(Warehouse.reading(spark, sf_dir))


def evidence_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode all stored evidence into a searchable table of cells."""
    tables = Warehouse.reading(spark, sf_dir)
    return explode_evidence_cells(tables["triage_recommendations"], tables)
