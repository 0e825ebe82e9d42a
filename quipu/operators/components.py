"""Connected components of a graph given as an edge table.

Groups (for example the departments of one project) are linked as a star to
their least member, which keeps them connected with one edge per member.  The
components come from alternating star steps: each vertex hands its neighbours on
to the least vertex it knows.  The number of edges never grows, whatever the
size of a hub, and long chains halve with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.session import ensure_checkpoint_dir


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's least
    member; distinct (group, member) pairs are formed map-side first."""
    pairs = memberships.select(group, member).filter(F.col(member).isNotNull()).distinct()
    roots = pairs.groupBy(group).agg(F.min(member).alias("_root"))
    return (pairs.join(roots, group)
            .select(F.col(member).alias("src"), F.col("_root").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "vertex") -> DataFrame:
    """Label every vertex with the least vertex of its component.

    ``vertices`` has one column ``vertex``; ``edges`` has (src, dst), in any
    direction, with loops and repeats.  Rounds go on until nothing changes.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    # Every edge points from the greater vertex u to the smaller v.
    stars = (edges.filter("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == state or not after[0]:
            break
        state = after
        # Greater neighbours of a vertex move to the least vertex next to it.
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved = (both.join(_least(both), "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct())
        # Smaller neighbours move to the least of them.
        stars = (moved.join(_least(moved), "u")
                 .select(F.explode(F.array(F.struct("u", F.col("least").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
                 .select("e.u", "e.v").filter("u <> v").distinct().checkpoint())
    labels = _least(stars).withColumnRenamed("u", vertex)
    return vertices.select(vertex).join(labels, vertex, "left").select(
        vertex, F.coalesce("least", vertex).alias("component"))
