"""Publish a warehouse in the Spark catalog, exposing its tables, masks, safe views and tools to SQL users."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from watchfloor.foundation.load import SOURCE_TIERS
from watchfloor.foundation.tenants import TIERS, Tenant
from watchfloor.functions.sql import quoted
from watchfloor.governance.classification import create_tagged_view
from watchfloor.governance.masks import MASKS
from watchfloor.governance.memberships import own_access, seed_memberships
from watchfloor.governance.policy import Policy
from watchfloor.governance.views import SAFE_VIEWS, build_safe_view
from watchfloor.session import run_concurrently
from watchfloor.sources.schemas import TABLES
from watchfloor.sources.versions import StoragePath
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.sql_functions import create_tool_functions, register_tools

# Tables populated by downstream jobs, mapped to their tiers.
SINK_TIERS = {"enrichment_results": "intel", "triage_recommendations": "risk"}

# Supporting tables that SQL users need to inspect triage or that the column masks depend on.
SUPPORT_TIERS = {
    "runbook_rules": "intel",
    "tool_outputs": "risk",
    "memberships": "risk",
}

_TABLE_TIERS = {**SOURCE_TIERS, **SINK_TIERS, **SUPPORT_TIERS}


def publish_catalog(warehouse: Warehouse, tenant: Tenant, policy: Policy) -> None:
    """Register the warehouse's tables in the tenant's namespaces. This only needs to run once and rewrites no tables.

    Each table is exposed as a view that reflects later warehouse writes and new source files. A masked table
    is a view over ``<name>_unmasked`` that checks ``current_user()`` against the stored memberships on every query.
    The safe views and tools read through that masked view.
    """
    spark = warehouse.spark
    for tier, description in TIERS.items():
        location = quoted(
            StoragePath(
                spark, warehouse.folder(f"namespaces/{tenant.prefix}_{tier}")
            ).absolute()
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {tenant.namespace(tier)} COMMENT '{description}' LOCATION {location}"
        )

    seed_memberships(warehouse, policy)
    relations = {name: sql_name(tenant, name) for name in _TABLE_TIERS}
    run_concurrently(
        spark, (partial(_publish_table, warehouse, tenant, name) for name in relations)
    )
    access_query = own_access(policy, relations["memberships"])
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name(tenant, 'own_access')} AS {access_query}"
    )
    is_privileged = f"(SELECT privileged FROM {sql_name(tenant, 'own_access')})"
    for name in MASKS.keys() & relations:
        columns = ", ".join(
            (
                f"if({is_privileged}, {column}, {MASKS[name][column]}) AS {column}"
                if column in MASKS[name]
                else column
            )
            for column in TABLES[name].schema.names
        )
        create_tagged_view(
            spark,
            relations[name],
            name,
            f"SELECT {columns} FROM {_qualified_raw_view_name(tenant, name)}",
        )

    raw_campaigns_view = _qualified_raw_view_name(tenant, "campaigns")
    _drop_conflicting_table(spark, relations["campaigns"])
    spark.sql(
        f"CREATE OR REPLACE VIEW {relations['campaigns']} AS SELECT * EXCEPT (actor) FROM {raw_campaigns_view}"
    )
    campaigns_with_actors = raw_campaigns_view
    if "threat_actors" in warehouse:
        actors_query = (
            f"SELECT actor_id, struct(*) AS actor FROM {relations['threat_actors']}"
        )
        campaigns_with_actors = (
            f"{relations['campaigns']} JOIN ({actors_query}) USING (actor_id)"
        )
    for name, definition in SAFE_VIEWS.items():
        query = definition.format(**relations | {"campaigns": campaigns_with_actors})
        spark.sql(f"CREATE OR REPLACE VIEW {tenant.namespace('cs')}.{name} AS {query}")
    create_tool_functions(
        spark, relations | {"campaigns": raw_campaigns_view}, tenant.namespace("tools")
    )


def sql_name(tenant: Tenant, table: str) -> str:
    """Return the qualified name :func:`publish_catalog` uses for a table or the ``tool_list`` or ``own_access`` view."""
    return f"{tenant.namespace(_TABLE_TIERS.get(table, 'tools'))}.{table}"


@dataclass(frozen=True)
class PublishedTables:
    """A table provider for tools and reports that reads a tenant's tables as SQL users see them."""

    spark: SparkSession
    tenant: Tenant

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(
            (_qualified_raw_view_name if name == "campaigns" else sql_name)(
                self.tenant, name
            )
        )

    def __contains__(self, name: str) -> bool:
        return name in _TABLE_TIERS


def create_tenant_session(spark: SparkSession, tenant: Tenant) -> SparkSession:
    """Create a session in which unqualified tool names resolve only to this tenant's tools.

    Spark resolves table functions only in the current namespace, and temporary functions take precedence.
    """
    session = spark.newSession()
    session.sql(f"USE {tenant.namespace('tools')}")
    return session


def register_views(warehouse: Warehouse) -> None:
    """Register the tables, safe views and tools in this session under unqualified names, with the caller's masks.

    Unlike :func:`publish_catalog`, this writes nothing and needs no metastore.
    """
    for name, table in TABLES.items():
        if table.derived or name in warehouse:
            warehouse[name].createOrReplaceTempView(name)
    for name in SAFE_VIEWS:
        build_safe_view(warehouse, name).createOrReplaceTempView(name)
    register_tools(warehouse.spark, warehouse)


def profile_tables(spark: SparkSession, tenant: Tenant) -> DataFrame:
    """Return row and null counts for every source and sink table, unmasked, and row counts for every safe view."""

    def profile_relation(
        relation: str, tier: str, name: str, object_type: str
    ) -> DataFrame:
        df = spark.table(relation).drop("actor")
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in df.columns
        )
        return df.selectExpr(
            f"'{tier}' AS tier",
            f"'{name}' AS object_name",
            f"'{object_type}' AS object_type",
            "count(*) AS row_count",
            f"{'bigint(NULL)' if object_type == 'view' else null_count_expr} AS null_cells",
        )

    table_profiles = [
        profile_relation(
            _qualified_raw_view_name(tenant, name),
            tier,
            name,
            "sink" if name in SINK_TIERS else "table",
        )
        for name, tier in (SOURCE_TIERS | SINK_TIERS).items()
    ]
    view_profiles = [
        profile_relation(f"{tenant.namespace('cs')}.{name}", "cs", name, "view")
        for name in SAFE_VIEWS
    ]
    return reduce(DataFrame.union, table_profiles + view_profiles)


def _raw_view_name(table: str) -> str:
    """Return the name of the view that exposes a table exactly as stored."""
    return (
        f"{table}_unmasked"
        if table in MASKS
        else "campaigns_with_actors" if table == "campaigns" else table
    )


def _qualified_raw_view_name(tenant: Tenant, table: str) -> str:
    return f"{tenant.namespace(_TABLE_TIERS[table])}.{_raw_view_name(table)}"


def _publish_table(warehouse: Warehouse, tenant: Tenant, table: str) -> None:
    _drop_conflicting_table(warehouse.spark, _qualified_raw_view_name(tenant, table))
    warehouse.publish(
        table, f"{tenant.prefix}_{_TABLE_TIERS[table]}", _raw_view_name(table)
    )


def _drop_conflicting_table(spark: SparkSession, view_name: str) -> None:
    """Drop an external table whose name conflicts with a view being created. Its data files are preserved."""
    table_type = (
        spark.catalog.getTable(view_name).tableType
        if spark.catalog.tableExists(view_name)
        else "VIEW"
    )
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {view_name}")
    elif table_type != "VIEW":
        raise ValueError(
            f"{view_name} exists and was not published from a warehouse; choose another prefix"
        )
