"""Connected components and breadth-first search distances for graphs with high-degree nodes."""

import itertools
import math
import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.operators.joins import lookup_join, narrow, filter_by_keys
from watchfloor.session import stage

# Pickle this module's task functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges that a Python task processes at a time.
EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame,
    block_edges: int = EDGES_PER_BLOCK,
    keep: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Return ``(node, component)`` for each node of the undirected edges ``(a, b)``. ``keep`` materializes each pass.

    Each component is labelled with one of its nodes. Each pass shuffles the edges by node, contracts the
    connected nodes within each block of edges, and continues on the smaller graph of merged groups that share a
    node. A group is labelled with its lowest-hash node, so that even a path graph shrinks by a constant
    factor per pass (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). At least
    one pass always runs, and passes repeat until the remaining edges fit in a single block.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    label_mappings, n_remaining = [], math.inf

    def merge_blocks(blocks: DataFrame, seed: int) -> DataFrame:
        hashed_edges = blocks.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS a_hash", f"xxhash64(b, {seed}) AS b_hash"
        )
        schema = f"node {node_type}, label {node_type}, home boolean"
        return keep(
            hashed_edges.mapInArrow(partial(_merge_blocks, block_edges), schema)
        )

    while n_remaining > block_edges:
        bidirectional_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        # Unlike repartition, rebalance splits the skewed partition of a high-degree node.
        block_labels = merge_blocks(
            bidirectional_edges.hint("rebalance", "a").sortWithinPartitions("a"),
            len(label_mappings),
        )
        node_labels = (
            block_labels.where("home")
            .groupBy("node")
            .agg(expr("min(label) AS component"))
        )
        label_mappings.append(node_labels)
        overlaps = lookup_join(block_labels, node_labels, ["node"], "inner").where(
            "label <> component"
        )
        edges = keep(
            overlaps.selectExpr(
                "least(label, component) AS a", "greatest(label, component) AS b"
            ).distinct()
        )
        n_remaining = edges.count()

    if n_remaining:
        label_mappings.append(
            merge_blocks(edges.coalesce(1), len(label_mappings)).selectExpr(
                "node", "label AS component"
            )
        )
    labels = label_mappings.pop()
    while label_mappings:
        parent_labels = labels.selectExpr("node AS component", "component AS _coarser")
        labels = lookup_join(
            label_mappings.pop(), parent_labels, ["component"]
        ).selectExpr("node", "coalesce(_coarser, component) AS component")
    return labels


def _merge_blocks(
    block_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, n_edges = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, block_edges):
            block.append(batch.slice(offset, block_edges))
            n_edges += block[-1].num_rows
            if n_edges >= block_edges:
                yield _merge_block(pa.concat_batches(block))
                block, n_edges = [], 0
    if block:
        yield _merge_block(pa.concat_batches(block))


def _merge_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with its component within the block. ``home`` flags nodes with outgoing edges in the block."""
    endpoints = pa.concat_arrays([block["a"], block["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [block["a_hash"].to_numpy(), block["b_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)

    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    has_outgoing_edges = np.bincount(src, minlength=len(nodes)) > 0
    return pa.record_batch(
        {"node": nodes, "label": nodes.take(labels), "home": has_outgoing_edges}
    )


def compute_hop_distances(memberships: DataFrame, start_links: DataFrame) -> DataFrame:
    """Return ``(member, hops)`` by breadth-first search over ``(member, link)`` string pairs from ``start_links``.

    Members of a starting link are one hop away, members that share any link with those are two, and so on
    until no new members are reached. Member-to-member pairs are never generated, even for high-degree links. The
    edges are materialized once, and each level shuffles and writes only its frontier. No full visited set is needed,
    since every node reached is either new or from the previous level.
    """
    edges = stage(memberships.select("member", "link").distinct())

    def get_adjacent_edges(nodes: DataFrame) -> DataFrame:
        return filter_by_keys(
            narrow(edges, nodes, nodes.columns), nodes.columns[0], nodes
        )

    links = stage(start_links.toDF("link").distinct())
    members = edges.select("member").limit(0)
    levels = []
    for hops in itertools.count(1):
        members = stage(
            get_adjacent_edges(links)
            .select("member")
            .distinct()
            .join(members, "member", "left_anti")
        )
        levels.append(members.selectExpr("member", f"{hops} AS hops"))
        if members.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        links = stage(
            get_adjacent_edges(members)
            .select("link")
            .distinct()
            .join(links, "link", "left_anti")
        )
