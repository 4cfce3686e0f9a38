"""Unweighted shortest paths, using breadth-first search with path doubling.

Most graphs are fully traversed after a dozen single hops. What remains is usually a few long
chains, for which one job per hop would be too slow. The search therefore joins edges end to end
into shortcuts, doubling their length as long as a count shows that the join stays within budget.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tripstar.operators.lookup import (
    is_broadcastable,
    lookup,
    prefilter_by_keys,
    repeated_lookup,
)
from tripstar.scratch import (
    AppendableTable,
    materialize,
    materialize_and_measure,
    temporary_tables,
)

_SINGLE_HOP_ITERATIONS = 16

# Shortcuts are doubled only if the join yields at most this many rows per edge, plus a base budget.
_SHORTCUT_BUDGET_PER_EDGE = 2
_BASE_SHORTCUT_BUDGET = 100_000

# A node's incoming and outgoing shortcuts are joined in tiles with about this many of each.
_TILE_JUMPS = 1000


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` and its lowest ``previous`` node.

    :param edges: directed pairs of ``source`` and ``target``.
    :param start_nodes: distinct values of ``node`` to search from.
    """
    with temporary_tables(edges.sparkSession) as keep, ExitStack() as cache_stack:
        distinct_edges = edges.filter(col("source") != col("target")).distinct()
        shortcuts, edge_count = materialize_and_measure(
            distinct_edges.withColumn("previous", col("source")), count("*")
        )
        visited_table = AppendableTable(
            edges.sparkSession, "node bigint, hops int, previous bigint"
        )
        frontier, frontier_size = visited_table.append(
            start_nodes.select("node", lit(0).alias("hops"))
        )

        # Invariant: all nodes within ``depth`` hops are visited; shortcuts span ``stride`` hops.
        depth, stride, next_doubling_depth = 0, 1, _SINGLE_HOP_ITERATIONS
        join_shortcuts = cache_stack.enter_context(
            repeated_lookup(shortcuts, "source", spread_by="target")
        )
        while frontier_size:
            visited = visited_table.read()
            if depth >= next_doubling_depth:
                settled = visited.filter(col("hops") <= depth - 2 * stride)
                doubled = _double_shortcuts(
                    shortcuts,
                    settled,
                    _SHORTCUT_BUDGET_PER_EDGE * edge_count + _BASE_SHORTCUT_BUDGET,
                )
                if doubled is None:
                    next_doubling_depth = 2 * depth
                else:
                    shortcuts, stride = doubled, 2 * stride
                    cache_stack.close()
                    shortcut_lookup = repeated_lookup(
                        shortcuts, "source", spread_by="target"
                    )
                    join_shortcuts = cache_stack.enter_context(shortcut_lookup)
                    frontier = visited.filter(col("hops") > depth - stride)
            frontier, frontier_size = visited_table.append(
                _filter_unvisited(
                    _expand_frontier(frontier, join_shortcuts, stride), visited
                )
            )
            depth += stride
        return keep(visited_table.read())


def _expand_frontier(
    frontier: DataFrame, join_shortcuts: Callable[[DataFrame], DataFrame], stride: int
) -> DataFrame:
    """Return the nodes one shortcut away from the frontier, each with its minimum hop count."""
    sources = frontier.select(
        col("node").alias("source"), (col("hops") + stride).alias("hops")
    )
    neighbours = join_shortcuts(sources)
    shortest = F.min(struct("hops", "previous")).alias("best")
    return (
        neighbours.groupBy(col("target").alias("node"))
        .agg(shortest)
        .select("node", "best.*")
    )


def _filter_unvisited(nodes: DataFrame, visited: DataFrame) -> DataFrame:
    if not is_broadcastable(visited):
        # The last iterations find few nodes, so avoid shuffling the entire visited set.
        nodes = materialize(nodes)
        visited = prefilter_by_keys(visited, nodes, ["node"])
    return nodes.join(visited, "node", "left_anti")


def _double_shortcuts(
    shortcuts: DataFrame, settled: DataFrame, budget: int
) -> DataFrame | None:
    """Return double-length shortcuts from unsettled nodes, or ``None`` if over the row budget."""
    settled_sources = settled.select(col("node").alias("source"))
    active = materialize(
        lookup(shortcuts, settled_sources, "source", "left_anti", spread_by="target")
    )
    incoming = active.select("source", col("target").alias("via"))
    outgoing = active.select(col("source").alias("via"), "target", "previous")

    in_degrees = incoming.groupBy("via").agg(
        count("*").cast("double").alias("arriving")
    )
    out_degrees = outgoing.groupBy("via").agg(count("*").alias("leaving"))
    degrees, pair_count = materialize_and_measure(
        in_degrees.join(out_degrees, "via"), F.sum(col("arriving") * col("leaving"))
    )
    if (pair_count or 0) > budget:
        return None
    bucket_counts = {
        side: ceil(col(side) / _TILE_JUMPS) for side in ("arriving", "leaving")
    }
    hubs = materialize(
        degrees.withColumns(bucket_counts).filter(greatest(*bucket_counts) > 1)
    )

    def assign_tiles(
        side: DataFrame, salt_col: str, other_salt_col: str, endpoint_col: str
    ) -> DataFrame:
        """Salt one side of a hub's shortcuts and replicate it to the other side's salt buckets."""
        with_counts = lookup(side, hubs, "via", spread_by=endpoint_col).fillna(
            1, list(bucket_counts)
        )
        salted = with_counts.withColumn(
            salt_col, pmod(xxhash64(endpoint_col), col(salt_col))
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )

    joined = assign_tiles(incoming, "arriving", "leaving", "source").join(
        assign_tiles(outgoing, "leaving", "arriving", "target"), ["via", *bucket_counts]
    )
    return materialize(
        joined.groupBy("source", "target").agg(F.min("previous").alias("previous"))
    )
