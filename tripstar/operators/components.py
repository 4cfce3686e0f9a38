"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with its lowest-hash neighbour and drops the resulting
self-loops. This shrinks any graph by a constant factor on average, so even a long chain needs only
a logarithmic number of progressively cheaper iterations. Each is one aggregation and two lookups,
so the neighbours of a high-degree node are never collected in a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tripstar.operators.lookup import is_broadcastable, lookup
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables

# Reusing the seed lets a high-degree node keep its lowest-hash label and absorb all its neighbours.
# Periodic reseeding guards against a worst-case hash order.
_STEPS_PER_SEED = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a ``source``/``target`` edge list.

    A component is labelled with the ID of an arbitrary one of its nodes.
    """
    with temporary_tables(edges.sparkSession) as persist_result:
        mappings = []
        for iteration in count():
            mapping = materialize(
                _find_min_hash_neighbours(edges, seed=iteration // _STEPS_PER_SEED)
            )
            mappings.append(mapping)
            edges, num_edges = materialize_and_measure(
                _contract_edges(edges, mapping), F.count("*")
            )
            if not num_edges:
                break

        # Compose the mappings in reverse, smallest first, so each large table is shuffled once.
        later_mappings: list[DataFrame] = []
        for mapping in reversed(mappings[1:]):
            if is_broadcastable(mapping):
                later_mappings.insert(0, mapping)
            else:
                later_mappings = [
                    materialize(_compose_label_mappings(mapping, later_mappings))
                ]
        return persist_result(_compose_label_mappings(mappings[0], later_mappings))


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    source_has_min_hash = xxhash64(lit(seed), "source") <= xxhash64(lit(seed), "target")
    candidate_labels = edges.select(
        explode(array("source", "target")).alias("node"),
        when(source_has_min_hash, col("source"))
        .otherwise(col("target"))
        .alias("offer"),
    )
    min_hash_label = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidate_labels.groupBy("node").agg(min_hash_label.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints, drop self-loops and deduplicate the remaining edges."""
    relabelled = edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        labels = mapping.toDF(endpoint, f"new_{endpoint}")
        relabelled = lookup(
            relabelled,
            labels,
            endpoint,
            "inner",
            spread_by=other_endpoint,
            keys_from=edges,
        )
    endpoints = ("new_source", "new_target")
    non_loop_edges = relabelled.filter(col("new_source") != col("new_target"))
    canonical_edges = non_loop_edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return canonical_edges.distinct()


def _compose_label_mappings(
    mapping: DataFrame, later_mappings: list[DataFrame]
) -> DataFrame:
    """Apply ``later_mappings`` to ``mapping`` in order, leaving unmatched labels unchanged."""
    composed = mapping
    for next_mapping in later_mappings:
        labels = next_mapping.toDF("component", "next")
        composed = lookup(
            composed, labels, "component", spread_by="node", keys_from=mapping
        )
        composed = composed.select(
            "node", coalesce("next", "component").alias("component")
        )
    return composed
