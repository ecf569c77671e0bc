"""Connected components of a graph given as links, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; ``component`` is its smallest reachable node.

    ``links`` has the bigint columns ``a`` and ``b``; links with a null end are left out. Alternates
    the large-star and small-star steps of Kiveris et al. (2014): each replaces a node's links by
    links to its smallest neighbour, so the number of links never grows and long chains shrink
    by a constant factor a round. A node with very many links costs a skewed join, which adaptive
    execution splits, and never a group held in one task.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = saved(links.where("high > low").distinct())
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = saved(_small_star(_large_star(links)))
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(links.select("low", "low").distinct())


def _digest(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node next to it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    both = both.union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    smaller = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(least).distinct()
