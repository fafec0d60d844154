"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestry.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its least neighbour or
    itself.  Both ways of a link are looked at, as one aggregate and one join,
    so a node with very many neighbours fits no task's memory and needn't."""
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    return (both.filter("dst > src").join(least, "src")
            .select(F.col("low").alias("src"), "dst").filter("src < dst").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the least of them."""
    least = links.groupBy("dst").agg(F.min("src").alias("low"))
    near = links.join(least, "dst")
    return (near.select(F.col("low").alias("src"), "dst")
            .union(near.select(F.col("low").alias("src"), F.col("src").alias("dst")))
            .filter("src < dst").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (src, dst): root is the least
    node that it reaches.

    Each round is written to the shared folder.  Rounds end when every node
    hangs from its root directly, after about log(nodes) of them.
    """
    links = saved(links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).filter("src < dst"), "links")
    while True:
        # In a star no node is both a root and under another one, or under two.
        under = links.select(F.col("dst").alias("node"))
        twice = under.groupBy("node").count().filter("count > 1").isEmpty()
        if twice and links.join(under, F.col("src") == F.col("node"), "left_semi").isEmpty():
            return links.select(F.col("dst").alias("node"), F.col("src").alias("root"))
        links = saved(_small_star(_large_star(links)), "links")
