"""Connected components of an undirected graph held as an edge table.

Every round rewires the edges with two steps.  The *large star* links each
vertex's larger neighbours to the smallest vertex it sees, the *small star*
does the same with its smaller neighbours.  Both keep components intact and
never add edges, and the edges end as stars: every vertex linked straight to
the smallest vertex of its component.  Long chains take a logarithmic number
of rounds.

A round is two grouped ``min`` aggregates, which combine map-side, and two
joins on the vertex, whose skewed partitions adaptive execution splits, so a
vertex with a huge degree is never gathered on one task.  The edges are staged
in the shared checkpoint folder after every round, so plans stay short and a
lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwright.session import stage


def _star(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``(u, v)`` edges with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.join(least, "u").where(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where(F.col("v") != F.col("m")) \
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(least.withColumnRenamed("m", "v")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """Label the vertices of ``edges`` (``src``, ``dst``; direction ignored).

    Returns ``v`` and ``label`` (the smallest vertex of the component) for
    every vertex that is not itself the smallest of its component.  Edges with
    a NULL end and self-loops are ignored.
    """
    spark = edges.sparkSession
    current = stage(spark, edges.where("src != dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
        "components")

    def state(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = state(current)
    while before[0]:
        current = stage(spark, _star(current), "components")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("v"), F.col("v").alias("label"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has a column ``v``; ``edges`` has ``src`` and ``dst`` among
    them.  Returns ``v`` and ``label``; a vertex without edges is its own label.
    """
    stars = component_stars(edges)
    return (vertices.select("v").distinct().join(stars, "v", "left")
            .select("v", F.coalesce("label", "v").alias("label")))
