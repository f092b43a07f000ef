"""Batch queries that run the tools over a directory of tables, for all keys referenced by incidents."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools import accounts, indicators
from watchfloor.tools.dossier import build_dossiers
from watchfloor.tools.enrichment import upsert_enrichments
from watchfloor.tools.registry import TOOLS
from watchfloor.tools.smoke import run_smoke_check
from watchfloor.tools.sql_functions import register_tools
from watchfloor.tools.usage import tool_usage

log = logging.getLogger(__name__)

# Enrichment timestamps for the backfill of handled incidents and for the open queue.
BACKFILL_RUN_TIME = datetime(2026, 6, 10, tzinfo=UTC)
QUEUE_RUN_TIME = datetime(2026, 6, 11, tzinfo=UTC)


def account_risk_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current risk of every account referenced by an incident."""
    tables = Warehouse.reading(spark, sf_dir)
    return accounts.get_account_risk(tables, tables["incidents"].select("account_id"))


def account_actions_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the protective actions taken on every account referenced by an incident, ranked newest first."""
    tables = Warehouse.reading(spark, sf_dir)
    return accounts.ranked_account_actions(
        tables, tables["incidents"].select("account_id")
    )


def pivot_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the campaign, actor, verdict and siblings of every known indicator seen in incidents."""
    tables = Warehouse.reading(spark, sf_dir)
    return indicators.pivot_indicator(
        tables, tables["incidents"].select("indicator_value")
    )


def blast_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accounts with incidents for each indicator, with their current risk band."""
    return indicators.blast_radius(Warehouse.reading(spark, sf_dir))


def enrich_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threat feed verdict for every artifact seen in incidents, matched by value or payload hash."""
    tables = Warehouse.reading(spark, sf_dir)
    return indicators.enrich_indicator(
        tables, _select_artifacts(tables["incidents"])
    ).drop("indicator_id")


def indicator_investigation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one dossier per artifact in the open queue: verdict, attribution, exposure and account status."""
    tables = Warehouse.reading(spark, sf_dir)
    return build_dossiers(
        tables, _select_artifacts(tables["incidents"].where("status = 'new'"))
    )


def tool_smoke_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log the tools, register them as SQL functions, and call each by name with example arguments from the data."""
    tables = Warehouse.reading(spark, sf_dir)
    for tool in TOOLS.values():
        log.info("%s(%s): %s", tool.name, tool.parameter, tool.description)
    register_tools(spark, tables)
    return run_smoke_check(tables)


def tool_catalog_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return usage counts for the tools in the ``tool_list`` view and any others found in stored evidence."""
    return tool_usage(Warehouse.reading(spark, sf_dir)["triage_recommendations"])


def enrichment_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert verdicts for handled incidents, then for the open queue a day later, and return the stored results."""
    warehouse = Warehouse.trial(spark, sf_dir)
    incidents = warehouse["incidents"]
    upsert_enrichments(
        warehouse,
        _select_artifacts(incidents.where("status <> 'new'")),
        BACKFILL_RUN_TIME,
    )
    upsert_enrichments(
        warehouse, _select_artifacts(incidents.where("status = 'new'")), QUEUE_RUN_TIME
    )
    return warehouse["enrichment_results"].selectExpr(
        "indicator_value",
        "* EXCEPT (indicator_value, enrichment_id, enriched_by, source)",
    )


def _select_artifacts(incidents: DataFrame) -> DataFrame:
    return incidents.where("indicator_value <> ''").select("indicator_value")
