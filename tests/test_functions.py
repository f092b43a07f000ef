"""Tests for row-level expressions. All malformed and malicious inputs are synthetic."""

import json
from datetime import date

import pytest

from tests.support import make_df
from watchfloor.feed.indicators import is_ipv4, parse_date_prefix, infer_malware_family
from watchfloor.functions import jsontext, measures, text
from watchfloor.functions.sql import with_columns_evaluated_once, quoted


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return [
        row[1]
        for row in sorted(
            df.selectExpr("n", expression).collect(), key=lambda row: row[0]
        )
    ]


def check(spark, expression, cases, data_type="string"):
    assert evaluate(spark, expression, cases, data_type) == list(cases.values())


@pytest.mark.parametrize(
    "value",
    [
        "O'Brien",
        "back\\slash\\",
        "'; DROP TABLE x; --",
        "${env:HOME}",
        "two\nlines",
        "",
    ],
)
def test_quoted_string_round_trips_as_sql_literal(spark, value):
    assert spark.sql(f"SELECT {quoted(value)}").first()[0] == value


def test_parse_json_strict_requires_single_complete_value(spark):
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        '[{"a": 1}]',
        '{"a": 1}],"x":[1',
        '{"a": 1}],"closed":true} x',
        '{}],"value":[{"a": 1}',
        '{"a": 1},"x":{}',
        '{"a": 1},"x":null}} x',
        '{"a": 1},"x":null},"y":{"z":1',
        '{}},"sealed":{"x":{"a": 1}',
        '{"a": {"b": 1',
        "",
        None,
    ]
    cases = {
        ' {"a": 1, "b": [2]}\n': "1",
        '{"a": {"z": 1.0, "b": true}}': '{"z":1.0,"b":true}',
        **dict.fromkeys(invalid_inputs),
    }
    check(spark, f"{jsontext.parse_json_strict('x', 'struct<a string>')}.a", cases)


def test_elements_and_members_preserve_exact_values(spark):
    values = ["[]", [], "null", None, 1, 1.0, True, 'é "quoted"\n', {"z": 1, "a": [2]}]
    compact_json = [
        json.dumps(value, separators=(",", ":"), ensure_ascii=False) for value in values
    ]
    assert evaluate(spark, jsontext.elements("x"), [json.dumps(values), "{}"]) == [
        compact_json,
        None,
    ]
    object_json = json.dumps(dict(zip("abcdefghi", values)))
    assert evaluate(spark, jsontext.members("x"), [object_json, "[]"]) == [
        dict(zip("abcdefghi", compact_json)),
        None,
    ]


def test_duplicate_key_uses_last_value_without_affecting_other_values(spark):
    check(
        spark, jsontext.elements("x"), {'[{"a": 1, "a": 2}, 3]': ['{"a":1,"a":2}', "3"]}
    )
    check(
        spark,
        jsontext.members("x"),
        {'{"a":[],"b":{"c":1,"c":2},"a":""}': {"a": '""', "b": '{"c":1,"c":2}'}},
    )


def test_preserve_float_literals_rewrites_only_integral_floats_outside_strings(spark):
    raw_json = r'{"a\" 1.0": [1.0, -20.00, 1.05, 1.0e3, 1.50, 7], "10.0.0.1": 3.0}'
    expected = (
        r'{"a\" 1.0": [1.0e0, -20.00e0, 1.05, 1.0e3, 1.50, 7], "10.0.0.1": 3.0e0}'
    )
    large_json = json.dumps(["1.0 \n"] * 50_000)
    check(
        spark,
        jsontext.preserve_float_literals("x"),
        {raw_json: expected, large_json: large_json},
    )


def test_extracts_json_object_from_text_and_code_fences(spark):
    cases = {
        '{"a": 1}': '{"a": 1}',
        '```json\n{"a":\n{"b": "}"}}\n```': '{"a":\n{"b": "}"}}',
        "} none {": "",
    }
    check(spark, jsontext.extract_json_object("x"), cases)


def test_pattern_tokens_are_trimmed_normalized_and_deduplicated(spark):
    cases = {
        "Mailbox Rule,mailbox-rule,\t mfa_fatigue ,,": ["mailbox_rule", "mfa_fatigue"],
        " , ": [],
        None: [],
    }
    check(spark, text.normalize_pattern_tokens("x"), cases)


def test_email_to_namespace_prefix(spark):
    cases = {
        "Vel.Tor+Work@mail.example": "vel_tor_work",
        "no at": "no_at",
        "é😀@a@b": "__",
        "@x": "",
    }
    check(spark, text.email_to_namespace_prefix("x"), cases)


def test_sequence_ids_are_padded_but_never_truncated(spark):
    check(
        spark,
        text.sequence_id("CMP-", "x", 4),
        {7: "CMP-0007", 123456: "CMP-123456"},
        "int",
    )
    check(
        spark,
        text.extract_sequence_number("x", "CMP-"),
        {"CMP-0012": 12, "CMP-": None, "CMP-1\n": None, "xCMP-1": None},
    )


def test_scores_are_clamped_and_banded(spark):
    cases = {
        -5: "low",
        39: "low",
        40: "medium",
        69: "medium",
        70: "high",
        89: "high",
        90: "critical",
        140: "critical",
    }
    check(
        spark,
        measures.risk_band(measures.clamped_score("x")),
        {**cases, None: None},
        "int",
    )


def test_percent_rounds_half_up_exactly(spark):
    check(
        spark,
        measures.percent("1L", "x"),
        {16: 6.3, 3: 33.3, 2000: 0.1, 2001: 0.0, 1: 100.0, 0: None},
        "bigint",
    )


def test_is_ipv4(spark):
    valid = ["1.2.3.4", "255.255.255.255", "0010.000.1.0"]
    invalid = [
        "1.2.3.256",
        "1.2.3",
        "1.2.3.4.5",
        "1..2.3",
        "1.2.3.4\n",
        "١.2.3.4",
        "1.2.3.-4",
        "a.example",
    ]
    check(
        spark,
        is_ipv4("x"),
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_parse_date_prefix(spark):
    invalid_cases = dict.fromkeys(
        ["2026-02-30", "2026-3-4", "0000-01-01", "04/03/2026", "", None]
    )
    check(
        spark,
        parse_date_prefix("x"),
        {" 2026-03-04 05:06:07 UTC": date(2026, 3, 4), **invalid_cases},
    )


def test_malware_family_prefers_valid_signature_over_first_known_tag(spark):
    cases = {
        " newFam ": "newFam",
        "NONE": "Mirai",
        "null": "Mirai",
        " ": "Mirai",
        None: "Mirai",
    }
    check(
        spark, infer_malware_family("x", "array('elf', NULL, 'MIRAI', 'Mozi')"), cases
    )
    check(spark, infer_malware_family("x", "array('elf')"), {None: "Generic"})


def test_columns_evaluated_once_are_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(3), digest="sha2(string(id), 256)"
    ).where("digest > '5' AND digest < 'c'")
    assert df._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1
