"""Joins that spread dominant groups, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.session import cut_lineage

#: A group is joined by broadcast when it holds more than this share of all rows, so at most 1/share groups are.
HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to their group's single row in ``groups``, however large one group is.

    ``size`` is the group's number of rows. Groups above ``HOT_SHARE`` of all
    rows, at most 1 / HOT_SHARE of them, are broadcast, so their rows stay where
    they are; the other rows meet their groups by a shuffle on ``key``. Both
    inputs are read more than once and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > F.lit(total * HOT_SHARE)
    hot = groups.filter(is_hot & (F.col(size) > 1))
    rest = groups.filter(~(is_hot & (F.col(size) > 1)))
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)))


def _with_least(links: DataFrame) -> DataFrame:
    """Add to every link (u, v) the least v of its u as m."""
    links = cut_lineage(links, "links")
    least = cut_lineage(links.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")), "least")
    return join_groups(links, least, "u", "n")


def connected_components(links: DataFrame) -> DataFrame:
    """The least node each node of ``links`` (u, v: numbers or texts) is connected with: node, component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the least one, then its smaller ones. Paths shrink
    geometrically, the number of links never grows, and each round is stored in
    the shared folder. Nodes that are their own component are left out.
    """
    larger = lambda df: df.filter("u > v").distinct()
    links, state = cut_lineage(larger(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))),
                               "links"), None
    while True:
        new = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if new == state or not new[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = new
        both = _with_least(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        large = larger(both.filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        small = _with_least(large)
        links = cut_lineage(larger(small.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")), "links")
