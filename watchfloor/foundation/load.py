"""Load CSV exports into typed tables."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from watchfloor.operators.joins import lookup_join
from watchfloor.session import scratch_tables, run_concurrently
from watchfloor.sources.files import read_csv, read_csv_in_splits
from watchfloor.sources.schemas import CAMPAIGN_FIELDS, TABLES
from watchfloor.sources.versions import StoragePath
from watchfloor.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A tenant's source tables, mapped to their tiers.
SOURCE_TIERS = {
    "threat_actors": "intel",
    "campaigns": "intel",
    "indicators": "intel",
    "indicator_intel": "intel",
    "investigations": "intel",
    "incidents": "intel",
    "accounts": "risk",
    "risk_signals": "risk",
    "account_risk_scores": "risk",
    "account_actions": "risk",
}


def load_table(
    warehouse: Warehouse,
    name: str,
    folder: str,
    single_line: Collection[str] = (),
    whole_files: bool = False,
) -> int:
    """Overwrite a table with ``<folder>/<name>.csv``, a file or a directory of files, and return its row count.

    Values that do not match their column's type become null, so an invalid value never drops a row. Files are split
    across tasks after a scan for record boundaries. The scan is skipped for the tables in ``single_line``, whose
    values contain no line breaks, and when ``whole_files`` is set, which reads each file in a single task.
    """
    observation = Observation()
    with scratch_tables(warehouse.spark) as materialize:

        def read_export(table: str, schema: str) -> DataFrame:
            if whole_files or table in single_line:
                return read_csv(
                    warehouse.spark,
                    f"{folder}/{table}.csv",
                    schema,
                    table not in single_line,
                )
            return read_csv_in_splits(
                warehouse.spark, f"{folder}/{table}.csv", schema, materialize
            )

        df = read_export(
            name, CAMPAIGN_FIELDS if name == "campaigns" else TABLES[name].columns
        )
        if name == "campaigns":
            df = _with_actors(
                df, read_export("threat_actors", TABLES["threat_actors"].columns)
            )
        warehouse.replace(name, df.observe(observation, expr("count(*) AS rows")))
    log.info("loaded %d rows into %s", observation.get["rows"], name)
    return observation.get["rows"]


def load_sources(
    warehouse: Warehouse,
    folder: str,
    single_line: Collection[str] = (),
    whole_files: bool = False,
) -> dict[str, int]:
    """Check that every source CSV exists, then load all source tables and return their row counts."""
    missing_tables = [
        name
        for name in SOURCE_TIERS
        if not StoragePath(warehouse.spark, f"{folder}/{name}.csv").exists()
    ]
    if missing_tables:
        raise FileNotFoundError(f"{folder} has no CSV for {', '.join(missing_tables)}")
    load_jobs = (
        partial(load_table, warehouse, name, folder, single_line, whole_files)
        for name in SOURCE_TIERS
    )
    return dict(zip(SOURCE_TIERS, run_concurrently(warehouse.spark, load_jobs)))


def _with_actors(campaigns: DataFrame, actors: DataFrame) -> DataFrame:
    """Denormalize the actor's record into each campaign to avoid a join at read time."""
    actor_struct = F.max(struct(*actors.columns[1:])).alias("actor")
    return lookup_join(
        campaigns, actors.groupBy("actor_id").agg(actor_struct), ["actor_id"]
    )
