"""Tests for the feed jobs. All feed records, including the malformed ones, are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    to_multiset,
    index_by_key,
    stopping_at,
    table,
)
from watchfloor import Warehouse
from watchfloor.feed import queries
from watchfloor.feed.duckdb_sql import MERGED_INDICATORS_UNRATED
from watchfloor.feed.exports import publish_feed, publish_urls, sample_feed
from watchfloor.feed.hunting import cluster_hosts
from watchfloor.feed.indicators import extract_indicators
from watchfloor.feed.merge import merge_feed
from watchfloor.feed.statuses import upsert_url_statuses
from watchfloor.sources.versions import VersionStore

PULL_DATE = date(2026, 3, 9)


def feed(spark, *records):
    rows = [
        (index, at(1), record_type, body if isinstance(body, str) else json.dumps(body))
        for index, (record_type, body) in enumerate(records)
    ]
    return table(spark, "feed_records", *rows)


def url(address, host, **fields):
    return "url", {"url": address, "host": host, **fields}


def make_detail_record(address, *hashes, **fields):
    payloads = [{"response_sha256": digest, **fields} for digest in hashes]
    return "url_detail", {"query_status": "ok", "url": address, "payloads": payloads}


def read_json_lines(path):
    return [
        json.loads(line)
        for file in Path(path).glob("*.json")
        for line in file.read_text().splitlines()
    ]


def read_csv_rows(path):
    return [
        row
        for file in Path(path).glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


@pytest.fixture
def pull(spark):
    return feed(
        spark,
        url(
            "http://1.2.3.4/a",
            "1.2.3.4",
            url_status="online",
            tags=["elf", "mirai"],
            date_added="2026-03-01 10:00",
        ),
        make_detail_record("http://1.2.3.4/a", "s1", "s2", signature="FromDetail"),
        (
            "payload",
            {
                "md5_hash": "m1",
                "sha256_hash": "s1",
                "file_size": "12",
                "signature": "Mozi",
            },
        ),
        url("http://1.2.3.4/a", "1.2.3.4", url_status="offline", reporter='a "b", c'),
        ("url", '{"url": "cut off'),
        ("url", " "),
    )


@pytest.fixture
def intel(spark, warehouse):
    warehouse.replace(
        "indicators",
        table(
            spark, "indicators", {"indicator_id": "IOC-999998"}, {"indicator_id": "x"}
        ),
    )
    existing_intel = {
        "indicator_id": "IOC-999998",
        "indicator_value": "m1",
        "feed_type": "md5",
    }
    warehouse.replace(
        "indicator_intel", table(spark, "indicator_intel", existing_intel)
    )
    mozi_campaign = {
        "campaign_id": "CMP-0009",
        "campaign_name": "Feed Mozi distribution",
    }
    warehouse.replace("campaigns", table(spark, "campaigns", mozi_campaign))
    return warehouse


def test_extract_indicators_keeps_first_occurrence_and_prefers_payload_records(pull):
    actual = index_by_key(
        extract_indicators(pull),
        "indicator",
        "url_status",
        "signature",
        "file_size",
        "linked_url",
    )
    assert actual == {
        "http://1.2.3.4/a": ("online", None, None, None),
        "1.2.3.4": (None, None, None, None),
        "m1": (None, "Mozi", 12, None),
        "s1": (None, "Mozi", 12, None),
        "s2": (None, "FromDetail", None, "http://1.2.3.4/a"),
    }


def test_publish_feed_writes_all_files_and_replaces_previous_release(
    spark, pull, tmp_path
):
    publish_feed(feed(spark, url("http://old.example/", "old.example")), str(tmp_path))
    publish_feed(pull, str(tmp_path))
    release_dir = Path(VersionStore(spark, str(tmp_path)).latest())
    assert len(read_json_lines(release_dir / "indicators")) == 5
    assert [row["md5_hash"] for row in read_csv_rows(release_dir / "payloads")] == [
        "m1"
    ]
    quarantined = {
        row["reason"]: row["body"]
        for row in read_json_lines(release_dir / "quarantine")
    }
    assert quarantined == {"malformed": '{"url": "cut off', "blank": " "}
    assert read_json_lines(release_dir / "counts") == [
        {
            "rows_per_type": {"url": 1, "host": 1, "md5": 1, "sha256": 2},
            "rows_per_file": {"indicators": 5, "payloads": 1, "quarantine": 2},
        }
    ]


def test_url_export_is_standard_csv(spark, pull, tmp_path):
    publish_urls(pull, str(tmp_path))
    rows = read_csv_rows(VersionStore(spark, str(tmp_path)).latest())
    exported = {(row["tags"], row["reporter"], row["linked_sha256"]) for row in rows}
    assert exported == {("elf|mirai", "", "s1|s2"), ("", 'a "b", c', "s1|s2")}


def test_sample_feed_skips_malformed_records(spark):
    records_df = feed(
        spark, *[("url", "broken")] * 9, *[url("u", "h")] * 3, *[("payload", {})] * 9
    )
    expected = [("url", 1, 9), ("url", 2, 10), ("payload", 1, 12), ("payload", 2, 13)]
    assert to_multiset(sample_feed(records_df, 2).drop("body")) == to_multiset(expected)


def assert_merged_once(warehouse):
    assert index_by_key(
        warehouse["indicators"],
        "indicator_id",
        "indicator_type",
        "campaign_id",
        "first_seen",
    ) == {
        "x": (None, None, None),
        "IOC-999998": (None, None, None),
        "IOC-999999": ("ipv4", "CMP-0011", date(2026, 3, 1)),
        "IOC-1000000": ("sha256", "CMP-0009", PULL_DATE),
        "IOC-1000001": ("sha256", "CMP-0010", PULL_DATE),
        "IOC-1000002": ("url", "CMP-0011", date(2026, 3, 1)),
    }
    assert index_by_key(
        warehouse["indicator_intel"], "indicator_value", "indicator_id"
    ) == {
        "m1": "IOC-999998",
        "1.2.3.4": "IOC-999999",
        "s1": "IOC-1000000",
        "s2": "IOC-1000001",
        "http://1.2.3.4/a": "IOC-1000002",
    }
    assert index_by_key(warehouse["campaigns"], "campaign_id", "campaign_name") == {
        "CMP-0009": "Feed Mozi distribution",
        "CMP-0010": "Feed FromDetail distribution",
        "CMP-0011": "Feed Mirai distribution",
    }


def test_merge_feed_is_idempotent(intel, pull):
    for _ in range(2):
        merge_feed(intel, extract_indicators(pull), PULL_DATE)
        assert_merged_once(intel)


@pytest.mark.parametrize("stop", ["campaigns", "indicators", "indicator_intel"])
def test_interrupted_merge_completes_on_retry(intel, pull, stop):
    with stopping_at("append", stop), pytest.raises(Stopped):
        merge_feed(intel, extract_indicators(pull), PULL_DATE)
    merge_feed(intel, extract_indicators(pull), PULL_DATE)
    assert_merged_once(intel)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_merged_indicators_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    existing_df = Warehouse.reading(spark, data_dir)["indicators"].selectExpr(
        "indicator_id", "true AS old"
    )
    merged_df = queries.feed_merge_indicators(spark, data_dir).join(
        existing_df, "indicator_id", "left"
    )
    assert merged_df.where(
        "old IS NULL AND (confidence BETWEEN 80 AND 95) IS NOT TRUE"
    ).isEmpty()
    unrated_df = merged_df.withColumn(
        "confidence", expr("if(old, confidence, NULL)")
    ).drop("old")
    assert_matches_sql(unrated_df, MERGED_INDICATORS_UNRATED, data_dir)


def test_url_status_upsert_uses_latest_record_and_is_idempotent(spark, intel, pull):
    address = "http://1.2.3.4/a"
    assert to_multiset(upsert_url_statuses(intel, pull)) == to_multiset(
        [(address, None, "offline", "inserted")]
    )
    assert to_multiset(upsert_url_statuses(intel, pull)) == to_multiset(
        [(address, "offline", "offline", "unchanged")]
    )
    assert (
        upsert_url_statuses(intel, feed(spark, url(address, "h"))).first().change
        == "unchanged"
    )
    assert (
        upsert_url_statuses(intel, feed(spark, url(address, "h", url_status="online")))
        .first()
        .change
        == "updated"
    )
    assert to_multiset(intel["url_statuses"]) == to_multiset([(address, "online")])


def test_hosts_are_clustered_only_by_shared_payloads(spark):
    records_df = feed(
        spark,
        *(url(f"u{host}", host) for host in "abcd"),
        *(
            make_detail_record("ua", "1"),
            make_detail_record("ub", "1", "2"),
            make_detail_record("uc", "2"),
            make_detail_record("ud", "3"),
        ),
        make_detail_record("url-without-a-host", "1", "3"),
        *(url("url-without-a-payload", host) for host in "ef"),
    )
    expected = {
        "a": ("a", 3),
        "b": ("a", 3),
        "c": ("a", 3),
        "d": ("d", 1),
        "e": ("e", 1),
        "f": ("f", 1),
    }
    assert (
        index_by_key(cluster_hosts(records_df), "host", "cluster_id", "cluster_size")
        == expected
    )
