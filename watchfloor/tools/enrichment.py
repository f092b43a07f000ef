"""Persist threat feed verdicts, one row per artifact."""

from datetime import datetime

from pyspark.sql.functions import current_timestamp, expr, lit

from watchfloor.operators.joins import Keys
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.indicators import enrich_indicator


def upsert_enrichments(
    warehouse: Warehouse, artifacts: Keys, enriched_at: datetime | None = None
) -> None:
    """Enrich ``artifacts`` and upsert the verdicts into ``enrichment_results``, which is created on first use.

    ``enrichment_id`` is derived from the artifact, so it is stable when the verdict is refreshed.
    """
    verdicts = enrich_indicator(warehouse, artifacts).where("indicator <> ''")
    results = verdicts.withColumnsRenamed(
        {"indicator": "indicator_value", "family": "payload_signature"}
    ).withColumns(
        {
            "enrichment_id": expr(
                "concat('ENR-', left(sha2(indicator_value, 256), 32))"
            ),
            "enriched_at": (
                current_timestamp() if enriched_at is None else lit(enriched_at)
            ),
            "enriched_by": lit(warehouse.caller.name),
            "source": lit("indicator_intel"),
        }
    )
    warehouse.upsert("enrichment_results", results)
