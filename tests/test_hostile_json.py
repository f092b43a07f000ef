"""Tests for parsing adversarial JSON. All inputs are synthetic and deliberately corrupted."""

import pytest

from tests.support import to_multiset, index_by_key, table
from watchfloor.feed.exports import publish_feed
from watchfloor.feed.indicators import extract_indicators
from watchfloor.feed.records import get_rejected_records
from watchfloor.plans.steps import explode_steps
from watchfloor.plans.validation import find_plan_problems


def make_feed_records(spark, *records):
    return table(
        spark,
        "feed_records",
        *((record_id, None, *record) for record_id, record in enumerate(records))
    )


def test_body_with_unbalanced_brackets_is_rejected_as_malformed(spark):
    injected_df = make_feed_records(spark, ("url", '{"url":"http://inj"}],"x":[1'))
    assert index_by_key(get_rejected_records(injected_df), "record_id", "reason") == {
        0: "malformed"
    }
    assert extract_indicators(injected_df).isEmpty()


def test_duplicate_key_or_invalid_element_does_not_drop_other_hashes(spark):
    feed_df = make_feed_records(
        spark,
        (
            "url_detail",
            '{"query_status":"ok","payloads":[{"response_md5":"a","x":1,"x":2},{"response_md5":"b"}]}',
        ),
        (
            "url_detail",
            r'{"query_status":"ok","payloads":[7,"{\"response_md5\":\"no\"}",{"response_md5":"c"}]}',
        ),
        (
            "url_detail",
            r'{"query_status":"ok","payloads":"[{\"response_md5\":\"no\"}]"}',
        ),
        ("url", r'{"url":"u","tags":"[\"one\"]"}'),
    )
    assert index_by_key(extract_indicators(feed_df), "indicator", "tags") == {
        "a": None,
        "b": None,
        "c": None,
        "u": ('["one"]',),
    }


def test_plan_with_duplicate_key_in_step_is_parseable(spark):
    plans = {
        "repeated": '[{"action":"x","action":"blast_radius","args":{"a":1,"a":2}},{"action":"get_account_risk"}]',
        "injected": '[{"action":"blast_radius"}]],"x":[1',
    }
    rules_df = table(
        spark,
        "runbook_rules",
        *({"rule_id": key, "action_plan": plan} for key, plan in plans.items())
    )
    expected = [
        ("repeated", "blast_radius", ["a"]),
        ("repeated", "get_account_risk", None),
    ]
    assert to_multiset(
        explode_steps(rules_df).select("rule_id", "action", "arg_names")
    ) == to_multiset(expected)
    assert index_by_key(find_plan_problems(rules_df), "rule_id", "problem") == {
        "injected": "empty_plan"
    }


@pytest.mark.parametrize("tasks", [None, 3])
def test_publish_feed_reads_raw_records_once(spark, tmp_path, tasks):
    raw_df = make_feed_records(spark, ("payload", '{"md5_hash":"a"}'), ("url", "{"))
    read_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    release = publish_feed(
        raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path), tasks
    )
    assert (read_count.value, release.rows_per_file) == (
        2,
        {"indicators": 1, "payloads": 1, "quarantine": 1},
    )
