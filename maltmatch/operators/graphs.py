"""Iterative work on the rating graph and the similarity graph.

Every pass is stored in the shared folder, so plans stay short and a lost executor costs one pass.
It is freed as soon as the next one is stored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.operators.skew import salted_join, with_group_minimum
from maltmatch.workspace import materialize, release_tables, get_target_partition_count


def compute_k_core(tried: DataFrame, min_degree: int) -> DataFrame:
    """The largest part of distinct ``(user_id, beer_id)`` rows in which every id is that frequent.

    Returns ``(side, id, degree)`` for its users and beers.
    """
    pairs = materialize(tried.select("user_id", "beer_id"))
    while True:
        ends = pairs.selectExpr(
            "stack(2, 'user', user_id, 'beer', beer_id) AS (side, id)"
        )
        degrees = materialize(
            ends.groupBy("side", "id").agg(F.count("*").alias("degree"))
        )
        weak = degrees.filter(F.col("degree") < min_degree)
        if weak.isEmpty():
            release_tables(pairs)
            return degrees
        # Few ids fall out after the first passes; stored, they are small enough to be broadcast.
        weak, remaining = materialize(weak), pairs
        for side in ("user", "beer"):
            ids = weak.filter(F.col("side") == side).select(
                F.col("id").alias(f"{side}_id")
            )
            remaining = remaining.join(ids, f"{side}_id", "left_anti")
        finished, pairs = pairs, materialize(remaining)
        release_tables(finished, degrees, weak)


def find_mutual_pairs(links: DataFrame) -> DataFrame:
    """``(low, high)`` for beers that link to each other."""
    ends = links.selectExpr(
        "least(beer_id, neighbor_id) AS low", "greatest(beer_id, neighbor_id) AS high"
    )
    return ends.groupBy("low", "high").count().filter("count = 2").drop("count")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """``(member, group_id)`` for edges ``(low, high)``; the id is the group's lowest member.

    That member itself has no row. Uses the large-star and small-star steps of Kiveris et al.
    (2014), which need a number of passes logarithmic in the length of a chain. Both steps deal a
    node's edges out by their other end, so the root of a giant group does not gather them.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        moved = materialize(large_star(edges))
        finished = edges
        edges = materialize(small_star(moved).distinct())
        release_tables(finished, moved)
    return edges.selectExpr("high AS member", "low AS group_id")


def large_star(edges: DataFrame) -> DataFrame:
    """Move each edge's lower end to that end's lowest neighbour."""
    lowest = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    moved = salted_join(edges, lowest, ["low"], spread="high", how="left")
    return moved.selectExpr("nvl(lowest, low) AS low", "high")


def small_star(edges: DataFrame) -> DataFrame:
    """Tie each node, and all its lower neighbours, to the lowest of them. Edges may repeat."""
    moved = with_group_minimum(
        edges, ["high"], F.col("low"), spread="low", name="lowest"
    )
    return moved.selectExpr("lowest AS low", "IF(low = lowest, high, low) AS high")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that has a lower neighbour has no other edge."""
    ends = edges.selectExpr("stack(2, low, false, high, true) AS (node, is_high)")
    unsettled = F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    return ends.groupBy("node").agg(unsettled).filter("unsettled").isEmpty()


def random_walk_with_restart(
    starts: DataFrame, links: DataFrame, steps: int, restart: float
) -> DataFrame:
    """Where a unit of mass on each ``beer_id`` of ``starts`` is after a walk with restart.

    In each step a beer passes its mass along its few ``links`` in proportion to their positive
    similarity; the new mass is ``1 - restart`` of what arrived plus ``restart`` of the start.

    The result is again a table of links, with the mass as ``similarity``. A walk is linear in its
    start, so any user's walk is a sum of these rows and the iteration does not grow with the users.
    """
    share = F.col("similarity") / F.sum("similarity").over(
        Window.partitionBy("beer_id")
    )
    outgoing = materialize(
        links.withColumn("share", (1 - restart) * share)
        .groupBy(F.col("beer_id").alias("at"))
        .agg(F.expr("collect_list(struct(neighbor_id AS next, share)) AS moves"))
    )
    mass = (
        materialize(starts.select("beer_id").distinct())
        .repartition(get_target_partition_count(links.sparkSession), "beer_id")
        .selectExpr("beer_id", "beer_id AS at", "1D AS mass")
    )
    # A walk always has a row at its origin, which puts the restart mass back in. Unlike a union
    # this keeps the partitioning by origin, so no step shuffles while the moves fit a broadcast.
    reentry = "IF(at = beer_id, array(named_struct('next', at, 'share', double(NULL))), array())"
    for _ in range(steps):
        mass = (
            mass.join(outgoing, "at", "left")
            .selectExpr(
                "beer_id", "mass", f"inline(concat(nvl(moves, array()), {reentry}))"
            )
            .groupBy("beer_id", F.col("next").alias("at"))
            .agg(F.expr(f"sum(nvl(mass * share, {restart!r}D)) AS mass"))
        )
    return materialize(
        mass.selectExpr("beer_id", "at AS neighbor_id", "mass AS similarity")
    )
