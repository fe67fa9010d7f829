"""Connected components of a graph given by its links.

Links are rewired in rounds of two steps (large star, small star): first every node
hands its greater neighbours to its smallest one, then its smaller neighbours. The
links of a component end as a star around its smallest node, after a number of rounds
that grows with the logarithm of the component's size. Every round is written to the
shared work folder, so the plan stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from partledger.session import new_work_dir


def _write(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the links; return them with their count and a sum that tells them apart."""
    seen = Observation("links")
    path = new_work_dir(links.sparkSession, "links")
    links.observe(seen, F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("mark")).write.parquet(path)
    told = seen.get
    return links.sparkSession.read.parquet(path), (told["n"], told["mark"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hubs = both.groupBy("src").agg(F.min("dst").alias("hub")).select("src", F.least("src", "hub").alias("hub"))
    return both.where(F.col("dst") > F.col("src")).join(hubs, "src").select(
        F.col("dst").alias("src"), F.col("hub").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    # Here src > dst holds for every link.
    hubs = links.groupBy("src").agg(F.min("dst").alias("hub"))
    moved = links.join(hubs, "src").where(F.col("dst") != F.col("hub")).select(
        F.col("dst").alias("src"), F.col("hub").alias("dst"))
    return moved.unionByName(hubs.select("src", F.col("hub").alias("dst"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, from ``links`` (src, dst).

    Returns ``node`` and ``root`` for every node that is not itself the smallest of its
    component. Links in either direction, repeated links and links of a node to itself
    are allowed; links with a null end are left out.
    """
    current = links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    current, mark = _write(current)
    while mark[0]:
        current, after = _write(_small_star(_large_star(current)))
        if after == mark:
            break
        mark = after
    return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
