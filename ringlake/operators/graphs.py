"""Graph algorithms implemented as iterative joins and aggregations over an edge list `(source, target)`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.operators.joins import join_lookup
from ringlake.workspace import materialize

_HOPS_PER_STAGE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (the component's smallest node ID) and component `size`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The number of edges never grows,
    and a path of n nodes takes about log n iterations.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)).distinct())
    component_sizes = links.groupBy(F.col("low").alias("component")).agg(
        (F.count("*") + 1).alias("size")
    )
    leaves = join_lookup(
        links.selectExpr("high AS node", "low AS component"),
        component_sizes,
        ["component"],
    )
    return component_sizes.selectExpr(
        "component AS node", "component", "size"
    ).unionByName(leaves)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `node` and `score` after exactly `iterations` steps of PageRank over edges with a `weight` column.

    Scores start uniform and sum to 1. A dangling node (no outgoing edges) distributes its score over all nodes.

    In each iteration, any score not propagated along an edge is redistributed uniformly. A final score is
    therefore a weighted sum of the mass reaching the node in 0, 1, 2, ... hops from a uniform start. This
    avoids a global aggregation between hops: the weights are derived from the per-hop totals at the end.
    """
    transitions = _damped_links(edges, damping)
    hop_mass = transitions.filter("is_own").selectExpr("source", "array(1D) AS by_hops")
    for hop in range(1, iterations + 1):
        incoming_mass = F.sum(F.col("share") * F.element_at("by_hops", -1))
        previous_hops = F.any_value(F.when(F.col("is_own"), F.col("by_hops")), True)
        hop_mass = (
            join_lookup(transitions, hop_mass, ["source"])
            .groupBy(F.col("target").alias("source"))
            .agg(F.array_append(previous_hops, incoming_mass).alias("by_hops"))
        )
        if hop % _HOPS_PER_STAGE == 0 or hop == iterations:
            hop_mass = materialize(hop_mass)

    hop_totals = hop_mass.agg(
        *(F.sum(F.col("by_hops")[hops]) for hops in range(iterations + 1))
    ).first()
    weights: list[float] = []
    if num_nodes := hop_totals[0]:
        for _ in range(iterations + 1):
            propagated_mass = sum(
                weight * total for weight, total in zip(weights, hop_totals[1:])
            )
            weights.insert(0, (1 - propagated_mass) / num_nodes)
    score = sum(
        (F.col("by_hops")[hops] * weight for hops, weight in enumerate(weights)),
        F.lit(0.0),
    )
    return hop_mass.select(F.col("source").alias("node"), score.alias("score"))


def _damped_links(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability and add a zero-weight self-loop for every node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = join_lookup(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / total AS share", "false AS is_own"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    return materialize(
        transitions.union(nodes.selectExpr("node", "node", "0D", "true"))
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return join_lookup(links, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    return join_lookup(links, _min_neighbours(links), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
