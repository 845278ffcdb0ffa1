"""Subscriber mobility between towers and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions.calls import has_start, has_subscriber, has_tower
from ringlake.functions.times import seconds_between
from ringlake.operators.dimensions import with_current_tower
from ringlake.operators.graphs import connected_components, page_rank
from ringlake.operators.joins import join_lookup
from ringlake.operators.ordered import with_window_measures, lag
from ringlake.operators.versions import current_subscribers
from ringlake.sources.datasets import read_table, read_tables
from ringlake.workspace import materialize

MAX_MOVE_SECONDS = 1800
FLOW_ITERATIONS = 20
FLOW_DAMPING = 0.85


def moves(calls: DataFrame) -> DataFrame:
    """Return each pair of a subscriber's consecutive calls at different towers, at most 30 minutes apart."""
    valid_calls = calls.filter(has_start() & has_subscriber() & has_tower()).select(
        "subscribers_id", "call_start", "msg_offset", "tower_id"
    )
    call_pairs = with_window_measures(
        valid_calls,
        ["subscribers_id"],
        ["call_start", "msg_offset"],
        drop_copies=True,
        from_tower=lag("tower_id"),
        left_at=lag("call_start"),
    )
    return call_pairs.select(
        "subscribers_id",
        "from_tower",
        F.col("tower_id").alias("to_tower"),
        seconds_between("left_at", "call_start").alias("gap_sec"),
    ).filter(f"from_tower != to_tower AND gap_sec <= {MAX_MOVE_SECONDS}")


def compute_transitions(calls: DataFrame) -> DataFrame:
    """Compute the move count, distinct subscribers and average time gap for each ordered pair of towers."""
    return (
        moves(calls)
        .groupBy("from_tower", "to_tower")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("subscribers_id").alias("unique_subscribers"),
            F.expr("double(sum(gap_sec)) / count(*) AS avg_gap_sec"),
        )
    )


def compute_tower_pagerank(calls: DataFrame) -> DataFrame:
    """Compute each tower's inbound and outbound moves and its PageRank (`flow_score`) in the transition graph."""
    edges = materialize(_build_transition_graph(calls))
    move_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (tower_id, moves_in, moves_out)"
        )
        .groupBy("tower_id")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    scores = page_rank(edges, FLOW_ITERATIONS, FLOW_DAMPING)
    return move_counts.join(
        scores.selectExpr("node AS tower_id", "score AS flow_score"), "tower_id"
    )


def find_mobility_zones(calls: DataFrame) -> DataFrame:
    """Link each tower to the neighbour it shares the most moves with and return connected components as zones."""
    top_neighbours = materialize(
        _build_transition_graph(calls)
        .selectExpr(
            "stack(2, source, target, target, source) AS (tower_id, other)", "weight"
        )
        .groupBy("tower_id", "other")
        .agg(F.sum("weight").alias("strength"))
        .groupBy("tower_id")
        .agg(F.expr("min_by(other, struct(-strength, other)) AS partner_id"))
    )
    zones = connected_components(
        top_neighbours.selectExpr("tower_id AS source", "partner_id AS target")
    )
    return top_neighbours.join(
        zones.selectExpr(
            "node AS tower_id", "component AS zone_id", "size AS zone_size"
        ),
        "tower_id",
    )


def compute_roaming_matrix(
    calls: DataFrame, subscriber_log: DataFrame, tower_log: DataFrame
) -> DataFrame:
    """Aggregate calls by the subscriber's current home region and the tower's current region."""
    subscriber_region_traffic = (
        with_current_tower(calls, tower_log)
        .groupBy(F.col("subscribers_id").alias("subscriber_id"), "tower_region")
        .agg(F.count("*").alias("calls"), F.sum("duration_sec").alias("total_duration"))
    )
    return (
        join_lookup(
            subscriber_region_traffic,
            current_subscribers(subscriber_log, "region"),
            ["subscriber_id"],
        )
        .groupBy(F.col("region").alias("home_region"), "tower_region")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("total_duration").alias("total_duration"),
            F.count("*").alias("unique_subscribers"),
        )
        .withColumn(
            "call_share",
            F.col("calls") / F.sum("calls").over(Window.partitionBy("home_region")),
        )
    )


def tower_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriber moves between each pair of towers.

    A move is two consecutive calls at different towers within 30 minutes. Moves are directed, and replayed
    records are deduplicated.
    """
    return compute_transitions(read_table(spark, data_dir, "hot_calls"))


def tower_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score towers by their centrality in subscriber movement, to prioritise maintenance.

    The score is PageRank over the `tower_transitions` graph, weighted by move count. Scores sum to 1.
    """
    return compute_tower_pagerank(read_table(spark, data_dir, "hot_calls"))


def tower_mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towers into zones by subscriber movement, for capacity planning.

    Each tower is linked to the neighbour it shares the most moves with, counting both directions. The zone ID is
    the lowest tower ID in the zone.
    """
    return find_mobility_zones(read_table(spark, data_dir, "hot_calls"))


def roaming_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down calls by subscriber home region and tower region.

    Both regions use current values. Shares sum to 1 for each home region, including non-roaming calls.
    """
    return compute_roaming_matrix(
        *read_tables(spark, data_dir, "hot_calls", "subscriber_log", "tower_log")
    )


def _build_transition_graph(calls: DataFrame) -> DataFrame:
    edges = moves(calls).selectExpr("from_tower AS source", "to_tower AS target")
    return edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
