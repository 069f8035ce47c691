"""Graph algorithms implemented as iterative joins.

All run to convergence rather than for a fixed number of iterations, and checkpoint their state to
shared storage, so losing an executor costs at most the iterations since the last snapshot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import summarize
from footfall.operators.lookup import HotKeySalting, lookup_join
from footfall.scratch import Snapshot

STEPS_PER_SNAPSHOT = 7


class Edges:
    """A materialized edge list keyed by ``source``, for traversal from many nodes at once.

    The edges are broadcast if small enough. Otherwise, edges of high-degree nodes are salted.
    """

    def __init__(self, edges: DataFrame):
        self.stored = Snapshot(edges)
        self.rows = self.stored.rows
        self._salting = (
            None if self.stored.fits_broadcast else HotKeySalting(self.rows, ["source"])
        )

    def follow(self, nodes: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row of ``nodes`` to the outgoing edges of its ``node``."""
        sources = nodes.withColumnRenamed("node", "source")
        if self._salting is None:
            return sources.join(F.broadcast(self.rows), "source", how)
        replicated = self._salting.copies(sources)
        return replicated.join(self._salting.rows, ["source", "_salt"], how).drop(
            "_salt"
        )


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank (``node``, ``score``) over distinct links (``source``, ``target``, ``weight``).

    The teleportation term is held constant between snapshots, so each iteration is a single join
    and sum. Every score, however small, converges to within a relative ``tolerance`` of its
    exact value. ``links`` is read several times.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping lies between 0 and 1, not at {damping}")
    endpoints = links.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)"
    )
    snapshot = nodes = Snapshot(summarize(endpoints, ["source"], outflow="sum(weight)"))
    scores = nodes.rows.selectExpr("source AS node", "1D AS score")
    num_nodes = scores.count()
    if not num_nodes:
        return scores

    link_transitions = lookup_join(links, nodes, ["source"]).selectExpr(
        "source",
        "target AS node",
        f"{damping}D * weight / outflow AS chance",
        "false AS stays",
    )
    # Zero-weight self-loops keep every node in the result and carry over its previous score.
    transitions = Edges(
        link_transitions.union(nodes.rows.selectExpr("source", "source", "0D", "true"))
    )
    # Longer paths add a negligible amount to any score, so errors accumulate over at most this many steps.
    error_horizon = 1 + math.log((1 - damping) ** 2 / num_nodes, damping)

    teleport_score = 1.0
    while True:
        aggregations = {
            "before": "sum(if(stays, score, 0))",
            "score": f"sum(score * chance) + {teleport_score}D",
        }
        for _ in range(STEPS_PER_SNAPSHOT):
            scores = summarize(transitions.follow(scores), ["node"], **aggregations)
        stale_snapshot = snapshot
        snapshot = Snapshot(scores)
        stale_snapshot.discard()
        scores = snapshot.rows
        total_score, lost_mass, residual = scores.selectExpr(
            "sum(score)",
            "sum(before - score)",
            f"max(abs(score - before) / ({teleport_score}D + before / {error_horizon}D))",
        ).first()
        # The error is at most about twice the residual, and normalization may double it again.
        if residual <= tolerance / 5:
            return scores.selectExpr("node", f"score / {total_score}D AS score")
        teleport_score += lost_mass / num_nodes


def shortest_paths(links: DataFrame, start: str) -> DataFrame:
    """Run a breadth-first search from ``start`` over distinct links (``source``, ``target``).

    Returns each reachable ``node``, its ``depth``, and ``via``, its smallest predecessor on a
    shortest path. Links into visited nodes are pruned at each snapshot, so long tails are cheap.
    """
    origin = links.sparkSession.sql(
        "SELECT ? AS node, 0 AS depth, string(NULL) AS via", [start]
    )
    remaining_links = links.select("source", "target").filter(F.col("target") != start)
    neighbours = remaining_links.filter(F.col("source") == start).selectExpr(
        "target", "1", "source"
    )
    visited = Snapshot(origin.union(neighbours))
    depth = 1
    stale_snapshots: list[Snapshot] = []
    while not (frontier := visited.rows.filter(f"depth = {depth}")).isEmpty():
        links_to_unvisited = lookup_join(
            remaining_links.withColumn("node", F.col("target")),
            visited,
            ["node"],
            "anti",
        )
        edges = Edges(links_to_unvisited.drop("node"))
        for step in range(STEPS_PER_SNAPSHOT):
            frontier = _expand_frontier(frontier, edges, depth + step)
        stale_snapshots.append(visited)
        visited = Snapshot(visited.rows.union(frontier.filter(f"depth > {depth}")))
        for snapshot in stale_snapshots:
            snapshot.discard()
        stale_snapshots = [edges.stored]
        remaining_links = edges.rows
        depth += STEPS_PER_SNAPSHOT
    return visited.rows


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by (``source``, ``target``).

    Every other iteration contracts each node into the neighbour with the lowest hash. The graph
    shrinks by a constant factor regardless of shape, so even a chain needs only O(log n) iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The remaining
    iterations pick the smallest neighbour, which collapses a star centred on it in one step.
    """
    edges = Snapshot(links.select("source", "target").filter("source != target"))
    contractions: list[Snapshot] = []
    while not edges.rows.isEmpty():
        neighbours = edges.rows.selectExpr(
            "stack(4, source, source, source, target, target, source, target, target)"
        ).toDF("node", "other")
        lowest_hash_sql = (
            f"min(struct(xxhash64({len(contractions)}, other), other)).other"
        )
        representative_sql = lowest_hash_sql if len(contractions) % 2 else "min(other)"
        contractions.append(
            Snapshot(summarize(neighbours, ["node"], component=representative_sql))
        )
        relabelled = _relabel(
            _relabel(edges.rows, "source", contractions[-1]), "target", contractions[-1]
        )
        remaining_edges = relabelled.filter("source != target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        stale_snapshot = edges
        edges = Snapshot(remaining_edges.distinct())
        stale_snapshot.discard()

    if not contractions:
        return edges.rows.toDF("node", "component")
    components = contractions.pop()
    for contraction in reversed(contractions):
        components = Snapshot(_relabel(contraction.rows, "component", components))
    return components.rows


def _expand_frontier(nodes: DataFrame, edges: Edges, depth: int) -> DataFrame:
    """Add the neighbours of the ``nodes`` at ``depth``, keeping each node's shortest known path."""
    candidates = edges.follow(nodes, "left").selectExpr(
        f"""stack(2, source, depth, via, if(depth = {depth}, target, NULL), depth + 1, source)
            AS (node, depth, via)"""
    )
    best_paths = summarize(
        candidates.filter("node IS NOT NULL"), ["node"], way="min(struct(depth, via))"
    )
    return best_paths.select("node", "way.*")


def _relabel(df: DataFrame, column: str, mapping: Snapshot) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    keyed = df.selectExpr("struct(*) AS row", f"{column} AS node")
    joined = lookup_join(keyed, mapping, ["node"], "left")
    relabelled = joined.selectExpr("row.*", "coalesce(component, node) AS label")
    return relabelled.withColumn(column, F.col("label")).drop("label")
