import json

import pytest

from tests.support import to_multiset, index_by_key, final_plan
from watchfloor import GUEST, Policy, Warehouse
from watchfloor.governance import queries
from watchfloor.governance.classification import audit_sensitive_columns
from watchfloor.governance.masks import REDACTED


def test_members_and_extra_users_are_privileged():
    policy = Policy("soc", " ben , ,", {"ana": ["soc"], "cy": ["support", "social"]})
    users = ("ana", "ben", "cy", "", "Ana", "unknown")
    assert [name for name in users if policy.caller(name).privileged] == ["ana", "ben"]


@pytest.mark.parametrize("arguments", [(" ",), ("soc", "", {"cy": "social"})])
def test_unsafe_policy_is_rejected(arguments):
    with pytest.raises(ValueError):
        Policy(*arguments)


def test_warehouse_masks_pii_when_caller_is_unspecified(spark, tiny_tables):
    accounts_df = Warehouse(spark, source=tiny_tables)["accounts"]
    assert to_multiset(
        accounts_df.select("customer_name", "email").distinct()
    ) == to_multiset([(REDACTED, REDACTED)])


def test_filters_apply_after_masking_and_masked_columns_are_pruned(spark, tiny_tables):
    tables = Warehouse.reading(spark, tiny_tables, GUEST)
    assert tables["accounts"].where("email LIKE '%@%'").isEmpty()
    assert tables["account_risk_scores"].where("risk_score IS NOT NULL").isEmpty()
    assert "ReadSchema: struct<account_id:string>" in final_plan(
        tables["accounts"].select("account_id", "email")
    )


def test_tagging_failure_logs_warning(stocked, caplog):
    report_df = audit_sensitive_columns(
        stocked, {"accounts": {"no_such_column": "internal", "region": "internal"}}
    )
    assert index_by_key(report_df, "column_name", "classification", "masked") == {
        "region": ("internal", False)
    }
    assert "could not tag accounts.no_such_column" in caplog.text


def reference_redaction(evidence):
    try:
        tool_outputs = json.loads(evidence)
    except (TypeError, ValueError):
        return None, 0, 0
    if not isinstance(tool_outputs, dict) or not all(
        isinstance(rows, list) and all(isinstance(row, dict) for row in rows)
        for rows in tool_outputs.values()
    ):
        return None, 0, 0
    masks = {"customer_name": REDACTED, "email": REDACTED, "risk_score": None}
    rows = [row for output in tool_outputs.values() for row in output]
    fields = [field for row in rows for field in row if field in masks]
    for row in rows:
        row.update({field: value for field, value in masks.items() if field in row})
    return (
        json.dumps(tool_outputs, sort_keys=True),
        len(fields) - fields.count("risk_score"),
        fields.count("risk_score"),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_redaction_matches_reference_implementation(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    evidence_by_id = index_by_key(
        Warehouse.reading(spark, source_dir)["triage_recommendations"],
        "recommendation_id",
        "evidence",
    )
    result_rows = queries.evidence_redaction(spark, source_dir).collect()
    assert sorted(row.recommendation_id for row in result_rows) == sorted(
        evidence_by_id
    )
    for key, is_parseable, redacted, text_count, score_count in result_rows:
        assert is_parseable == (redacted is not None)
        normalized_json = redacted and json.dumps(json.loads(redacted), sort_keys=True)
        assert (normalized_json, text_count, score_count) == reference_redaction(
            evidence_by_id[key]
        )
