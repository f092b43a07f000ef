import os

import pytest

from tests.support import (
    Stopped,
    to_multiset,
    index_by_key,
    settings,
    max_shuffle_rows,
    stopping_at,
    table,
)
from watchfloor import GUEST, SERVICE, Policy, Warehouse, signed_in
from watchfloor.foundation.catalog import (
    PublishedTables,
    profile_tables,
    publish_catalog,
    create_tenant_session,
)
from watchfloor.foundation.job import build_foundation
from watchfloor.foundation.load import SOURCE_TIERS, load_table
from watchfloor.foundation.tenants import Tenant
from watchfloor.governance.masks import REDACTED
from watchfloor.governance.memberships import (
    acting_as,
    resolve_caller,
    update_memberships,
    get_privileged_users,
)
from watchfloor.runbook.review import approve_all
from watchfloor.sources.files import write_csv
from watchfloor.tools.sql_functions import TOOL_TABLES
from watchfloor.triage.job import run_triage

TENANT = Tenant("7_up")
POLICY = Policy("soc", extra_users="o'neil")

# Synthetic rows; tables not listed here are exported empty.
EXPORTS = {
    "threat_actors": [{"actor_id": "TA-1", "actor_name": "Newt"}],
    "campaigns": [
        {"campaign_id": "CMP-1", "actor_id": "TA-1"},
        {"campaign_id": "CMP-2", "actor_id": "TA-9"},
    ],
    "indicators": [
        {
            "indicator_id": "IOC-1",
            "indicator_value": "o'clock.example",
            "campaign_id": "CMP-1",
        }
    ],
    "accounts": [
        {
            "account_id": "ACC-1",
            "customer_name": ' Vel "T",\nOr',
            "email": "vel@mail.example",
        }
    ],
    "account_risk_scores": [
        {
            "score_id": "S",
            "account_id": "ACC-1",
            "risk_score": 91,
            "risk_band": "critical",
        }
    ]
    * 2,
    "account_actions": [{"action_id": "A", "account_id": "ACC-1"}],
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for name in SOURCE_TIERS:
        write_csv(
            table(spark, name, *EXPORTS.get(name, ())).drop("actor"),
            f"{export_dir}/{name}.csv",
        )
    return str(export_dir)


@pytest.fixture(scope="module")
def built(spark, exports, tmp_path_factory):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path_factory.mktemp("tenant")), caller=SERVICE
    )
    row_counts = build_foundation(warehouse, exports, TENANT, POLICY)
    assert row_counts == {name: len(EXPORTS.get(name, ())) for name in SOURCE_TIERS}
    return warehouse


def test_tenant_prefix_is_derived_from_email_unless_overridden(spark):
    assert (
        Tenant.of_user(spark, "Vel.O'Tor+Work@mail.example").prefix == "vel_o_tor_work"
    )
    assert Tenant.of_user(spark, "vel@mail.example", override="team1").prefix == "team1"
    with pytest.raises(ValueError):
        Tenant("a`; DROP")


def test_build_foundation_raises_on_missing_sources(warehouse, tmp_path):
    with pytest.raises(ValueError, match="source folder"):
        build_foundation(warehouse, " ", TENANT, POLICY)
    with pytest.raises(FileNotFoundError, match="accounts"):
        build_foundation(warehouse, str(tmp_path), TENANT, POLICY)


def test_membership_changes_apply_to_next_query(spark, built):
    session = create_tenant_session(spark, TENANT)
    unmasked = (' Vel "T",\nOr', 91)
    masked = (REDACTED, None)
    statements = (
        "SELECT customer_name, risk_score "
        "FROM 7_up_risk.accounts JOIN 7_up_risk.account_risk_scores USING (account_id)",
        "SELECT customer_name, risk_score FROM get_account_risk('ACC-1')",
    )

    def query_as(user):
        with acting_as(session, user):
            return {tuple(session.sql(statement).first()) for statement in statements}

    assert (query_as("ana"), query_as("o'neil")) == ({masked}, {unmasked})
    update_memberships(
        built, joining=[("ana", "soc"), ("ana", "soc"), ("cy", "support")]
    )
    assert (query_as("ana"), query_as("cy")) == ({unmasked}, {masked})
    assert [
        resolve_caller(built, POLICY, user).privileged
        for user in ("ana", "o'neil", "cy")
    ] == [True, True, False]
    update_memberships(built, leaving=[("ana", "soc")])
    assert query_as("ana") == {masked}
    with pytest.raises(PermissionError):
        update_memberships(built.as_caller(GUEST), joining=[("guest", "soc")])


def test_revocation_applies_to_all_access_paths_and_persists_after_republish(
    spark, stocked
):
    policy = Policy("soc", memberships={"ana": ["soc"]})
    tenant = Tenant("revoked")
    publish_catalog(stocked, tenant, policy)
    existing_session = signed_in(stocked, policy, "ana")

    def get_access_results():
        with acting_as(spark, "ana"):
            readers = (
                PublishedTables(spark, tenant),
                existing_session,
                signed_in(stocked, policy, "ana"),
            )
            unmasked_flags = [
                tables["accounts"].first().customer_name != REDACTED
                for tables in readers
            ]
        return {*unmasked_flags, not get_privileged_users(stocked, policy).isEmpty()}

    assert get_access_results() == {True}
    update_memberships(stocked, leaving=[("ana", "soc")])
    assert get_access_results() == {False}
    publish_catalog(stocked, tenant, policy)
    assert get_access_results() == {False}
    with pytest.raises(PermissionError):
        approve_all(existing_session)
    assert not stocked.versions("runbook_rules")


def test_views_reflect_triage_and_new_files_without_reload_or_republish(
    spark, tiny_tables, tmp_path
):
    input_tables = Warehouse.reading(spark, tiny_tables)
    source = tmp_path / "source"
    tenant = Tenant("live")
    for name in ("runbook_rules", *TOOL_TABLES):
        input_tables[name].write.parquet(f"{source}/{name}.parquet")
    warehouse = Warehouse(spark, f"{tmp_path}/root", str(source), SERVICE)
    published = PublishedTables(spark, tenant)
    publish_catalog(warehouse, tenant, POLICY)

    def count_new_incidents():
        return published["incidents"].where("status = 'new'").count()

    assert count_new_incidents() > 0 and published["triage_recommendations"].isEmpty()
    run_triage(warehouse)
    assert count_new_incidents() == 0 and to_multiset(
        published["triage_recommendations"]
    ) == to_multiset(warehouse["triage_recommendations"])
    late_df = table(spark, "incidents", {"incident_id": "late", "status": "new"})
    late_df.write.mode("append").parquet(f"{source}/incidents.parquet")
    assert count_new_incidents() == 1
    assert index_by_key(run_triage(warehouse).outcomes(), "incident_id", "status") == {
        "late": "uncovered"
    }
    assert count_new_incidents() == 0 and {
        version.kind for version in warehouse.versions("incidents")
    } == {"rewrite"}


def test_csv_without_multiline_values_is_split_across_tasks(spark, warehouse, tmp_path):
    lines = [
        "signal_id,account_id,signal_type,signal_value,weight,observed_at",
        *(f"S{n},A,,,," for n in range(900)),
    ]
    (tmp_path / "risk_signals.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            max_shuffle_rows(
                spark,
                lambda: load_table(
                    warehouse, "risk_signals", str(tmp_path), ["risk_signals"]
                ),
            )
            == 0
        )
        single_line_df = warehouse["risk_signals"]
        assert load_table(warehouse, "risk_signals", str(tmp_path)) == 900
    assert len(single_line_df.inputFiles()) == 3 and to_multiset(
        single_line_df
    ) == to_multiset(warehouse["risk_signals"])


def test_views_tools_and_tags_are_published(spark, built):
    assert index_by_key(
        spark.table("7_up_cs.threat_summary"), "campaign_id", "actor_name"
    ) == {"CMP-1": "Newt"}
    explanations_df = spark.table("7_up_cs.account_action_explanations")
    assert index_by_key(explanations_df, "account_label", "risk_band") == {
        "Customer-1": "critical"
    }
    session = create_tenant_session(spark, TENANT)
    pivot_df = session.sql(
        "SELECT * FROM pivot_indicator(:value)", args={"value": "o'clock.example"}
    )
    assert pivot_df.first().actor_name == "Newt"
    tags = index_by_key(
        spark.sql("SHOW TBLPROPERTIES 7_up_intel.investigations"), "key", "value"
    )
    assert tags["classification.detailed_notes"] == "restricted"
    parameters = index_by_key(
        session.sql("SELECT * FROM tool_list WHERE description <> ''"),
        "tool",
        "parameter",
    )
    assert len(parameters) == 5 and (
        parameters["blast_radius"],
        parameters["get_account_risk"],
    ) == ("ind", "acct")


def test_rerun_after_crash_is_idempotent_and_preserves_sinks(spark, built, exports):
    built.append(
        "triage_recommendations",
        table(spark, "triage_recommendations", {"recommendation_id": "R"}),
    )
    profile_before = to_multiset(profile_tables(spark, TENANT))
    assert (
        len(profile_before) == 15
        and ("risk", "triage_recommendations", "sink", 1, 10) in profile_before
    )
    with stopping_at("replace", "accounts"), pytest.raises(Stopped):
        build_foundation(built, exports, TENANT, POLICY)
    build_foundation(built, exports, TENANT, POLICY)
    assert to_multiset(profile_tables(spark, TENANT)) == profile_before


def test_publish_replaces_table_with_mismatched_schema(spark, built, tmp_path):
    spark.sql("DROP VIEW 7_up_intel.indicators")
    spark.sql(
        f"CREATE TABLE 7_up_intel.indicators (outdated int) USING parquet LOCATION '{tmp_path}'"
    )
    publish_catalog(built, TENANT, POLICY)
    assert spark.table("7_up_intel.indicators").first().indicator_id == "IOC-1"
    assert tmp_path.exists()
