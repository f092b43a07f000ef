"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, desc_nulls_last, spark_partition_id

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    index_by_key,
    final_plan,
    make_df,
    settings,
)
from watchfloor.operators.graph import connected_components, compute_hop_distances
from watchfloor.operators.joins import index_by_any, lookup_join, narrow, filter_by_keys
from watchfloor.operators.mentions import with_mentions
from watchfloor.operators.ordered import number_rows, running, top_n
from watchfloor.operators.reduce import first_per_key, last_per_key


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_first_and_last_per_key_select_whole_rows(spark):
    df = make_df(
        spark,
        "k string, t int, v string",
        [("a", 1, "old"), ("a", 2, None), ("a", None, "x"), (None, 1, "n")],
    )
    assert to_multiset(last_per_key(df, ["k"], ["t"])) == to_multiset(
        [("a", 2, None), (None, 1, "n")]
    )
    assert to_multiset(first_per_key(df, ["k"], ["t"])) == to_multiset(
        [("a", None, "x"), (None, 1, "n")]
    )


def test_lookup_does_not_match_null_keys(spark):
    df = make_df(spark, "k string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "k string, v int", [("a", 1), (None, 2)])
    assert to_multiset(lookup_join(df, lookup_df, ["k"])) == to_multiset(
        [("a", 1), ("b", None), (None, None)]
    )
    assert (
        to_multiset(filter_by_keys(df, "k", lookup_df.union(lookup_df)))
        == to_multiset(filter_by_keys(df, "k", "a"))
        == to_multiset([("a",)])
    )


def test_lookup_join_enables_aqe_skew_join_against_aggregate(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 'hot', string(id)) AS k", "md5(string(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("k").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in final_plan(skewed_df.join(counts_df, "k", "left"))
        assert "skew=true" in final_plan(lookup_join(skewed_df, counts_df, ["k"]))


def test_index_by_any_selects_first_row_across_key_columns(spark):
    df = make_df(
        spark,
        "id int, a string, b string",
        [(2, "x", None), (1, "y", "x"), (3, "z", "z")],
    )
    assert index_by_key(index_by_any(df, ["a", "b"], "key", ["id"]), "key", "id") == {
        "x": 1,
        "y": 1,
        "z": 3,
    }
    assert index_by_key(
        index_by_any(df, ["a", "b"], "key", ["id"], "x"), "key", "id"
    ) == {"x": 1}


@pytest.mark.parametrize(
    ("slots", "most"),
    [(2**20, 12), (16, 10_001)],
    ids=["few keys", "more keys than slots"],
)
def test_narrow_preserves_all_matching_rows(spark, monkeypatch, slots, most):
    monkeypatch.setattr("watchfloor.operators.joins.NARROWING_SLOTS", slots)
    df = spark.range(10_000).selectExpr("nullif(string(id), '0') AS k")
    keys_df = df.where("k IS NULL OR k LIKE '%000'")
    filtered_rows = to_multiset(narrow(df, keys_df.union(keys_df), ["k"]))
    assert (
        to_multiset(keys_df) <= filtered_rows <= to_multiset(df)
        and filtered_rows.total() < most
    )


def test_top_n_returns_ranked_rows(spark):
    assert to_multiset(top_n(spark.range(100), [desc("id")], 2)) == to_multiset(
        [(1, 99), (2, 98)]
    )


@pytest.mark.parametrize("within", [(), ("k",)])
def test_number_rows_matches_sort_order(spark, within):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaabcd"), rng.choice([None, *range(40)])) for _ in range(600)
    ] + [("a", 7)] * 400
    row_counts, expected = Counter(), []
    for key, value in sorted(
        rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    ):
        row_counts[key if within else None] += 1
        expected.append((row_counts[key if within else None], key, value))
    numbered_df = number_rows(
        make_df(spark, "k string, v int", rows).repartition(6),
        [desc_nulls_last("v"), "k"],
        within,
    )
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_number_rows_distributes_identical_rows_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(0, 4000, 1, 8).selectExpr("id DIV 4000 AS same"), ["same"]
    )
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 2000
    )
    assert sorted(row.position for row in numbered_df.collect()) == list(range(1, 4001))


def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([*"aaaaaab", None]), t, *[rng.choice([None, None, t % 17])] * 3)
        for t in range(800)
    ]
    df = make_df(spark, "k string, t int, total bigint, low int, high int", rows)
    window = "OVER (PARTITION BY k ORDER BY t DESC)"
    expected_df = df.selectExpr(
        "k", "t", f"sum(total) {window}", f"min(low) {window}", f"max(high) {window}"
    )
    assert to_multiset(
        running(df, ["k"], [desc("t")], {"total": "sum", "low": "min", "high": "max"})
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("pass_bytes", [1000, 50], ids=["one pass", "three passes"])
def test_mentions_match_substring_search(spark, pass_bytes):
    tokens = [
        "a",
        "ab",
        "abcdefgh",
        "abcdefghij",
        "abcdefghxy",
        "😀\n.",
        "ab",
        "",
        None,
    ]
    texts = [
        "",
        None,
        "xab",
        "abcdefghi",
        "-" * 3000 + "abcdefghxy",
        "😀\n. abcdefghij abcdefghij",
    ]
    mentions_df = with_mentions(
        make_df(spark, "id int, text string", enumerate(texts)),
        "text",
        make_df(spark, "token string", [(token,) for token in tokens]),
        pass_bytes,
    )
    expected = {
        n: tuple(sorted({t for t in tokens if t and t in (text or "")}))
        for n, text in enumerate(texts)
    }
    assert index_by_key(mentions_df, "id", "mentions") == expected


def groups_of(labels):
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("block_edges", [1_000_000, 60])
def test_connected_components_on_chain_star_and_random_graphs(spark, block_edges):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)] + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [
        (f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(120)
    ] + [("self", "self")]
    expected = {node: node for edge in edges for node in edge}
    for a, b in edges:
        old_label, new_label = expected[a], expected[b]
        expected = {
            node: new_label if label == old_label else label
            for node, label in expected.items()
        }
    components_df = connected_components(
        make_df(spark, "a string, b string", edges), block_edges
    )
    assert groups_of(index_by_key(components_df, "node", "component")) == groups_of(
        expected
    )


def test_hop_distances_match_breadth_first_search(spark):
    rng = random.Random(4)
    edges = [(f"c{n}", f"c{n + step}") for n in range(9) for step in (0, 1)] + [
        ("alone", "apart")
    ]
    edges += [(f"m{rng.randrange(60)}", f"l{rng.randrange(60)}") for _ in range(70)] * 2
    seed_links = {"c0", "l1", "l2", "l3", "unused"}
    expected, links, hops = {}, seed_links, 1
    while frontier := {
        member for member, link in edges if link in links and member not in expected
    }:
        expected.update(dict.fromkeys(frontier, hops))
        links, hops = {link for member, link in edges if member in frontier}, hops + 1
    distances_df = compute_hop_distances(
        make_df(spark, "member string, link string", edges),
        make_df(spark, "link string", [(link,) for link in seed_links]),
    )
    assert index_by_key(distances_df, "member", "hops") == expected
