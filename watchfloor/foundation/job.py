"""Tenant setup job."""

from collections.abc import Collection

from watchfloor.foundation.catalog import SINK_TIERS, publish_catalog
from watchfloor.foundation.load import load_sources
from watchfloor.foundation.tenants import Tenant
from watchfloor.governance.policy import Policy
from watchfloor.sources.warehouse import Warehouse


def build_foundation(
    warehouse: Warehouse,
    csv_folder: str,
    tenant: Tenant,
    policy: Policy,
    single_line: Collection[str] = (),
    whole_files: bool = False,
) -> dict[str, int]:
    """Load the ten source tables, create missing sinks, publish the catalog and return the loaded row counts.

    Every step is idempotent, so the job can safely be rerun after an interruption.
    See :func:`~watchfloor.foundation.load.load_table` for ``single_line`` and ``whole_files``.
    """
    if not csv_folder or not csv_folder.strip():
        raise ValueError("a source folder with the tenant's CSV exports is required")
    row_counts = load_sources(warehouse, csv_folder, single_line, whole_files)
    for name in SINK_TIERS:
        warehouse.create_if_absent(name)
    publish_catalog(warehouse, tenant, policy)
    return row_counts
