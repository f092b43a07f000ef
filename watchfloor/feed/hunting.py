"""Threat hunting on a feed pull: match incidents to new indicators and cluster related hosts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.feed.records import parse_records_of_kind, extract_served_payloads
from watchfloor.functions.sql import to_columns
from watchfloor.operators.graph import connected_components
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.reduce import first_per_key
from watchfloor.session import stage
from watchfloor.sources.schemas import Tables
from watchfloor.tools.indicators import ARTIFACT_COLUMNS


def retro_hunt(typed_indicators: DataFrame, tables: Tables) -> DataFrame:
    """Return incidents whose artifact matches a typed feed indicator and has no existing verdict."""
    known_values = tables["indicator_intel"].selectExpr(
        f"explode(array({', '.join(ARTIFACT_COLUMNS)})) AS indicator_value"
    )
    deduplicated_df = first_per_key(
        typed_indicators.selectExpr(
            "indicator_value", "feed_type", "family", "is_active"
        ),
        ["indicator_value"],
        ["feed_type"],
    )
    new_indicators = deduplicated_df.join(
        known_values.distinct(), "indicator_value", "left_anti"
    )
    incidents = tables["incidents"].selectExpr(
        "incident_id", "account_id", "indicator_value", "status", "created_at"
    )
    return lookup_join(incidents, new_indicators, ["indicator_value"], "inner")


def cluster_hosts(records: DataFrame) -> DataFrame:
    """Cluster hosts that are connected by shared payloads, directly or transitively.

    To avoid a pairwise self-join, each host is linked only to the minimum host with the same URL or payload, so
    the edge count grows linearly with the hosts per payload. The cluster ID is the minimum host in the cluster.
    """
    hosts = stage(
        parse_records_of_kind(records, "url")
        .where("host <> ''")
        .select("url", "host")
        .distinct()
    )
    url_payloads = extract_served_payloads(records).selectExpr(
        "url", "explode(payloads.response_sha256) AS sha256"
    )
    min_host_per_url = hosts.groupBy("url").agg(expr("min(host) AS leader"))
    url_payloads = stage(
        lookup_join(
            url_payloads.where("sha256 <> ''").distinct(),
            min_host_per_url,
            ["url"],
            "inner",
        )
    )

    # Hosts that share a URL are linked only if that URL served a payload.
    url_edges = lookup_join(
        hosts, url_payloads.select("url", "leader").distinct(), ["url"], "inner"
    )
    shared_payloads = (
        url_payloads.groupBy("sha256")
        .agg(*to_columns("min(leader) AS host", "max(leader) AS other"))
        .where("host <> other")
    )
    payload_edges = lookup_join(url_payloads, shared_payloads, ["sha256"], "inner")
    edges = (
        url_edges.select("host", "leader")
        .union(payload_edges.select("host", "leader"))
        .where("host <> leader")
    )

    components = connected_components(
        edges.distinct().toDF("a", "b")
    ).withColumnRenamed("node", "host")
    members = hosts.select("host").distinct().join(components, "host", "left")
    members = members.selectExpr("host", "coalesce(component, host) AS component")
    clusters = members.groupBy("component").agg(
        *to_columns("min(host) AS cluster_id", "count(*) AS cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
