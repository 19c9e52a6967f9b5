"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.staging import Stage


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """The component of each linked node: node and component, its smallest reachable node.

    ``links`` has two columns of node ids, in any order and with repeats.  Nodes that
    are the smallest of their component are not listed.  Each pass hangs all
    neighbours of a node under the smallest of them, first the larger ones and then
    the smaller ones, until every component is a star; the number of passes grows
    with the logarithm of the longest chain.  Only a row count and a checksum reach
    the driver.
    """
    stage = Stage(links.sparkSession, label)
    a, b = links.columns
    ids = F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")
    edges = stage.write("0", links.where(F.col(a) != F.col(b)).select(*ids).distinct())
    before, step = None, 0
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % (1 << 31))).first()) != before:
        before = now
        if not now[0]:
            break
        both = edges.union(edges.select("parent", "node"))
        least = both.groupBy("node").agg(F.least(F.min("parent"), "node").alias("root"))
        larger = (both.join(least, "node").where("parent > node")
                  .select(F.col("parent").alias("node"), F.col("root").alias("parent")).distinct())
        least = larger.groupBy("node").agg(F.min("parent").alias("root"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("root").alias("parent")),
                                             F.struct(F.col("parent").alias("node"), F.col("root").alias("parent"))))
                           .alias("edge")).select("edge.*").where("node != parent").distinct())
        step += 1
        edges = stage.write(str(step), smaller)
        stage.drop(str(step - 1))
    return edges.select("node", F.col("parent").alias("component"))
