"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import stored


def connect(links: DataFrame) -> DataFrame:
    """(node, root): for every node of `links` (columns a, b), the smallest node it reaches.

    Links are replaced by links to smaller nodes until every node hangs on its root: first larger
    neighbours, then smaller ones are handed to a node's smallest neighbour. A node of very many
    links costs a join on its number, never a list in one task. Links of a node with itself count as
    a node; nulls are left out. Each pass is written to the shared folder.
    """
    given = stored(links.select("a", "b").distinct(), "graph-links")
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    now, seen = given.where("a != b"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        now = stored(lower.where("a != b").distinct(), "graph-links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").withColumn("root", F.coalesce("root", "node"))
        seen = state
