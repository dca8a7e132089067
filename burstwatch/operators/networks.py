"""Detect coordinated hosts in the bipartite graph of hosts and the URLs they visit.

Hosts are never joined pairwise, so a popular URL produces only one row per visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from burstwatch.functions.columns import coalesce_zero
from burstwatch.operators.graphs import bipartite_core, connected_components
from burstwatch.operators.hot_keys import HOT_KEY_ROW_THRESHOLD, skew_aware_join
from burstwatch.sources.folders import materialize

_CHECKPOINT_INTERVAL = 5


def find_attack_rings(results: DataFrame, min_attacks: int) -> DataFrame:
    """Group hosts into connected components by the URLs they attack in common.

    A host attacks a URL if it has at least ``min_attacks`` flagged rows for it. Returns one row per
    attacker: ``ip``, ``ring_id`` (the ring's minimum ``ip``), ``ring_hosts`` and ``ring_urls``.
    """
    attacks = materialize(
        _filter_valid_visits(results.where("is_bot"))
        .groupBy("ip", "url")
        .agg(count("*").alias("rows"))
        .where(col("rows") >= min_attacks)
    )
    # Linking a URL's attackers to a single hub gives the same components as linking every pair.
    hubs = attacks.groupBy("url").agg(F.min("ip").alias("other"))
    edges = skew_aware_join(attacks, hubs, ["url"], "inner").select(
        col("ip").alias("node"), "other"
    )
    hosts = edges.groupBy("node").agg(
        count_if(col("node") == col("other")).alias("hub_of")
    )
    members = materialize(
        hosts.join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumnRenamed("node", "ip")
    )
    rings = members.groupBy("component").agg(
        F.min("ip").alias("ring_id"),
        count("*").alias("ring_hosts"),
        F.sum("hub_of").alias("ring_urls"),
    )
    return skew_aware_join(members, rings, ["component"], "inner").drop(
        "component", "hub_of"
    )


def find_click_farm_core(
    events: DataFrame, min_clicks: int, min_degree: int
) -> DataFrame:
    """Find the k-core of the host-URL click graph, where k is ``min_degree``.

    An edge requires at least ``min_clicks`` distinct click IDs. Returns ``node_kind``, ``node`` and
    ``core_ties`` (the node's degree within the core).
    """
    edges = (
        _filter_valid_visits(events.where(col("event_type") == "click"))
        .groupBy("ip", "url")
        .agg(count_distinct("id").alias("clicks"))
        .where(col("clicks") >= min_clicks)
    )
    return (
        bipartite_core(edges, "ip", "url", min_degree)
        .withColumnRenamed("ip", "host")
        .unpivot([], ["host", "url"], "node_kind", "node")
        .groupBy("node_kind", "node")
        .agg(count("*").alias("core_ties"))
    )


def propagate_bot_scores(
    results: DataFrame,
    num_iterations: int,
    damping: float,
    edges_per_salt: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Score hosts by their proximity to known bots in the host-URL graph.

    Known bots stay at 1 and all others start at 0. In each iteration a URL takes the mean score of
    its hosts, and then a host takes ``damping`` times the mean score of its URLs. The edges of
    high-degree hosts and URLs are salted into splits of about ``edges_per_salt``.

    Returns ``ip``, ``known_bot``, ``urls`` and ``score``.
    """
    visits = materialize(
        _filter_valid_visits(results)
        .groupBy("ip", "url")
        .agg(bool_or("is_bot").alias("flagged"))
    )
    hosts = materialize(
        visits.groupBy("ip")
        .agg(bool_or("flagged").alias("known_bot"), count("*").alias("urls"))
        .withColumn("host", monotonically_increasing_id())
    )
    host_visits = skew_aware_join(visits, hosts, ["ip"], "inner")
    pages = materialize(
        host_visits.groupBy("url")
        .agg(count("*").alias("visitors"), count_if("known_bot").alias("bots"))
        .withColumn("page", monotonically_increasing_id())
    )
    # Iterate on numeric IDs instead of long strings. Edges of known bots are excluded, because
    # they only add a constant to each URL.
    non_bot_visits = skew_aware_join(
        host_visits.where(~col("known_bot")), pages, ["url"], "inner"
    )

    def count_salts(degree_col: str) -> Column:
        return ceil(col(degree_col) / edges_per_salt)

    host_salt = pmod(xxhash64("page"), count_salts("urls")).alias("host_salt")
    page_salt = pmod(xxhash64("host"), count_salts("visitors")).alias("page_salt")
    edges = non_bot_visits.select(
        "host", "page", "urls", "visitors", "bots", host_salt, page_salt
    )
    edges = materialize(edges)

    def join_to_edges(scores: DataFrame, node_col: str, degree_col: str) -> DataFrame:
        exploded_salt = explode(sequence(lit(0), count_salts(degree_col) - 1)).alias(
            f"{node_col}_salt"
        )
        return edges.join(
            scores.select(node_col, "score", exploded_salt),
            [node_col, f"{node_col}_salt"],
        )

    scores = hosts.select("host", "urls", lit(0.0).alias("score"))
    for iteration in range(1, num_iterations + 1):
        page_scores = (
            join_to_edges(scores, "host", "urls")
            .groupBy("page", "visitors", "bots")
            .agg(((col("bots") + F.sum("score")) / col("visitors")).alias("score"))
        )
        scores = (
            join_to_edges(page_scores, "page", "visitors")
            .groupBy("host", "urls")
            .agg((damping * avg("score")).alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores = materialize(scores)
    score = when(col("known_bot"), 1.0).otherwise(coalesce_zero("score"))
    return (
        hosts.join(scores.drop("urls"), "host", "left")
        .withColumn("score", score)
        .drop("host")
    )


def _filter_valid_visits(events: DataFrame) -> DataFrame:
    return events.where(col("ip").isNotNull() & (col("url") != ""))
