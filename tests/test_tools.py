import pytest
from pyspark.sql.functions import struct

from tests.support import (
    at,
    to_multiset,
    index_by_key,
    final_plan,
    make_df,
    table,
    make_tables,
)
from watchfloor import GUEST, Warehouse
from watchfloor.cases.files import build_case_files
from watchfloor.governance.masks import REDACTED
from watchfloor.operators.joins import BroadcastKeys
from watchfloor.tools.enrichment import upsert_enrichments
from watchfloor.tools.indicators import enrich_indicator, pivot_indicator
from watchfloor.tools.registry import TOOLS, call_tool, tool_specs
from watchfloor.tools.smoke import example_arguments
from watchfloor.tools.sql_functions import register_tools


@pytest.fixture(scope="module")
def tables(spark, awkward_tables):
    return Warehouse.reading(spark, awkward_tables)


def keys(spark, *values):
    return make_df(spark, "key string", [(value,) for value in values])


@pytest.mark.parametrize("name", TOOLS)
def test_single_key_batch_and_sql_calls_return_same_rows(spark, tables, name):
    tool = TOOLS[name]
    examples = example_arguments(tables)
    if tool.parameter == "account_id":
        arguments = ["ACC-001024", "x' OR '1'='1", ""]
    else:
        arguments = ["hot.example", "IOC-000007", examples["hash"], "#1 o'clock", ""]
    register_tools(spark, tables)
    duplicate_keys_df = keys(spark, *arguments, *arguments)
    batch_rows, *other_results = (
        tool.run(tables, key_input).select(tool.key, struct(*tool.outputs)).collect()
        for key_input in (
            duplicate_keys_df,
            BroadcastKeys(duplicate_keys_df),
            arguments * 2,
        )
    )
    assert batch_rows and all(
        to_multiset(rows) == to_multiset(batch_rows) for rows in other_results
    )
    for argument in arguments:
        expected = to_multiset(output for key, output in batch_rows if key == argument)
        sql_df = spark.sql(
            f"SELECT * FROM {name}(:argument)", args={"argument": argument}
        )
        assert sql_df.columns == list(tool.outputs)
        assert (
            to_multiset(call_tool(tables, name, argument))
            == to_multiset(sql_df)
            == expected
        )


def test_call_tool_applies_tool_sort_order(tables):
    hits = [
        row.hits for row in call_tool(tables, "blast_radius", "hot.example").collect()
    ]
    assert hits == sorted(hits, reverse=True) and hits[0] > hits[-1]
    timestamps = [
        row.taken_at
        for row in call_tool(tables, "get_account_actions", "ACC-001024").collect()
    ]
    non_null_timestamps = sorted(filter(None, timestamps), reverse=True)
    assert timestamps == non_null_timestamps + [None] * (
        len(timestamps) - len(non_null_timestamps)
    )


def test_single_key_filter_is_pushed_down_to_both_scans(tables):
    assert (
        final_plan(call_tool(tables, "get_account_risk", "ACC-001024")).count(
            "EqualTo(account_id,ACC-001024)"
        )
        == 2
    )


def test_unknown_tool_error_lists_valid_names(tables):
    with pytest.raises(
        ValueError, match="enrich_indicator, pivot_indicator, blast_radius"
    ):
        call_tool(tables, "frobnicate", "x")


def test_tool_specs_declare_one_required_parameter():
    required = {
        spec["name"]: spec["parameters"]["required"]
        for spec in tool_specs()
        if spec["description"]
    }
    assert len(required) == 5
    assert (required["blast_radius"], required["get_account_risk"]) == (
        ["indicator"],
        ["account_id"],
    )


def test_tools_and_case_files_are_masked_for_unprivileged_caller(tables):
    guest_tables = tables.as_caller(GUEST)
    for df in (
        call_tool(guest_tables, "get_account_risk", "ACC-001024"),
        build_case_files(guest_tables).where("account_id = 'ACC-001024'"),
    ):
        assert to_multiset(
            df.select("customer_name", "risk_score").distinct()
        ) == to_multiset([(REDACTED, None)])


def test_single_case_file_matches_its_row_in_full_result(tables):
    assert to_multiset(build_case_files(tables, "INC-00007")) == to_multiset(
        build_case_files(tables).where("incident_id = 'INC-00007'")
    )
    assert build_case_files(tables, "INC-00007").count() == 1
    assert build_case_files(tables, "INC-unknown").isEmpty()


def test_sibling_indicators_keep_duplicates_and_exclude_own_value(spark):
    values = ["a"] * 20 + ["b", "b", *"cdefghijk", None]
    rows = [
        {"indicator_id": f"I{n:02}", "indicator_value": v, "campaign_id": "C"}
        for n, v in enumerate(values)
    ]
    pivots_df = pivot_indicator(
        make_tables(spark, indicators=rows), keys(spark, "a", "k", "I31")
    )
    assert index_by_key(
        pivots_df, "lookup_key", "sibling_count", "sibling_indicators"
    ) == {
        "a": (11, tuple("bbcdefgh")),
        "k": (30, ("a",) * 8),
        "I31": (0, ()),
    }


def test_enrichment_matches_values_and_hashes_but_not_ids_or_blanks(spark):
    intel_rows = [
        {
            "indicator_id": "IOC-1",
            "indicator_value": "u",
            "payload_md5": "m",
            "payload_sha256": "",
            "family": "F",
        }
    ]
    enriched_df = enrich_indicator(
        make_tables(spark, indicator_intel=intel_rows),
        keys(spark, "u", "m", "U", "IOC-1", "", None),
    )
    assert index_by_key(enriched_df, "indicator", "family") == {
        "u": "F",
        "m": "F",
        **dict.fromkeys(["U", "IOC-1", "", None]),
    }


def test_upsert_enrichments_updates_rows_and_preserves_ids(spark, warehouse):
    warehouse.clear("indicator_intel")
    upsert_enrichments(warehouse, keys(spark, "a", "b", "", None), at(1))
    original_by_id = index_by_key(
        warehouse["enrichment_results"],
        "enrichment_id",
        "indicator_value",
        "enriched_by",
        "source",
    )
    warehouse.replace(
        "indicator_intel",
        table(spark, "indicator_intel", {"indicator_id": "I", "indicator_value": "a"}),
    )
    for _ in range(2):
        upsert_enrichments(warehouse, "a", at(2))
    results_df = warehouse["enrichment_results"]
    expected = {"a": ("ok", at(2)), "b": ("no_results", at(1))}
    assert (
        index_by_key(results_df, "indicator_value", "query_status", "enriched_at")
        == expected
    )
    assert (
        index_by_key(
            results_df, "enrichment_id", "indicator_value", "enriched_by", "source"
        )
        == original_by_id
    )
    assert sorted(original_by_id.values()) == [
        (value, "watchfloor", "indicator_intel") for value in "ab"
    ]
