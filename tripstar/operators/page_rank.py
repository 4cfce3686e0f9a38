"""PageRank, optimized for graphs in which most nodes are sources or sinks.

A score is ``base + damping * received``, with the same base for all nodes. Only a relay node, one
with both incoming and outgoing edges, can propagate more than the base, and most locations are
visited just once. All iterations but the last therefore run on relay nodes only, and the score
redistributed from dangling nodes is derived from one sum per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, lit

from tripstar.operators.lookup import lookup, repeated_lookup
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``source`` and ``target`` pairs.

    Duplicate edges add weight. A dangling node's score is distributed evenly across all nodes.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    with temporary_tables(edges.sparkSession) as keep:
        links = _build_weighted_links(edges)
        nodes, (node_count, non_dangling_count) = materialize_and_measure(
            _compute_node_stats(links), array(count("*"), count_if("sends"))
        )
        if not node_count:
            return keep(nodes.select("node", col("inflow").alias("score")))

        def compute_next_base(base: float, relay_total: float) -> float:
            propagated_score = non_dangling_count * base + damping * relay_total
            return (1 - damping * propagated_score) / node_count

        relays = materialize(nodes.filter(col("sends") & (col("inflow") > 0)))
        targets = relays.select(col("node").alias("target"))
        relay_links = materialize(
            lookup(links, targets, "target", "left_semi", spread_by="node")
        )

        base, relay_total = 1 / node_count, 0.0
        received = relays.select("node", lit(0.0).alias("received"))
        with repeated_lookup(relay_links, "node", spread_by="target") as join_links:
            for _ in range(iterations - 1):
                next_received = _propagate_scores(
                    relays, join_links(received), base, damping
                )
                base = compute_next_base(base, relay_total)
                received, total = materialize_and_measure(
                    next_received, F.sum("received")
                )
                relay_total = total or 0.0

        all_links = lookup(links, received, "node", "inner", spread_by="target")
        score = compute_next_base(base, relay_total) + damping * col("received")
        return keep(
            _propagate_scores(nodes, all_links, base, damping).select(
                "node", score.alias("score")
            )
        )


def _build_weighted_links(edges: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``target``) links with their ``share`` of the node's out-degree."""
    edge_counts = materialize(
        edges.groupBy(col("source").alias("node"), "target").count()
    )
    out_degrees = edge_counts.groupBy("node").agg(F.sum("count").alias("total"))
    weighted = lookup(edge_counts, out_degrees, "node", "inner", spread_by="target")
    share = (col("count") / col("total")).alias("share")
    return materialize(weighted.select("node", "target", share))


def _compute_node_stats(links: DataFrame) -> DataFrame:
    """Sum each node's incoming weights (``inflow``) and flag those with out-edges (``sends``)."""
    sources = links.select("node", lit(0.0).alias("share"), lit(True).alias("sends"))
    endpoints = sources.union(links.select("target", "share", lit(False)))
    return endpoints.groupBy("node").agg(
        F.sum("share").alias("inflow"), bool_or("sends").alias("sends")
    )


def _propagate_scores(
    nodes: DataFrame, links: DataFrame, base: float, damping: float
) -> DataFrame:
    """Sum each node's incoming contributions, given links with their source's ``received``."""
    base_contribs = nodes.select("node", (col("inflow") * base).alias("amount"))
    relay_contribs = links.select("target", damping * col("received") * col("share"))
    return (
        base_contribs.union(relay_contribs)
        .groupBy("node")
        .agg(F.sum("amount").alias("received"))
    )
