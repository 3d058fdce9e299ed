"""Connected components of a large link table, by random contraction.

Every round gives each node the neighbour (or itself) with the smallest
random rank of that round, and links between nodes become links between
the nodes chosen.  The number of linked nodes falls by a constant factor
per round whatever the shape of the graph, so long chains take a number of
rounds that grows with the logarithm of their length.  A round is one
aggregation and three joins over pairs of longs.  All joins are merge joins:
a broadcast of such a table takes many times its file size on the driver, and
several rounds' broadcasts can be held there at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundstar.llm.storage import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of long columns (a, b).

    ``component`` is the smallest node of the component.  Repeated links,
    links in both directions and links of a node to itself are allowed; a
    link with a null end is ignored.  An empty table gives an empty result.
    """
    nodes = links.where("a IS NOT NULL AND b IS NOT NULL")
    live = materialized(nodes.where("a != b").distinct(), "links")
    labels = materialized(
        nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        .withColumn("root", F.col("node")), "labels")
    turn = 0
    while not live.isEmpty():
        turn += 1
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def rank(name: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("r"), F.col(name).alias("n"))

        chosen = materialized(
            both.groupBy("a").agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", rank("a"))["n"].alias("parent")), "parents")
        labels = materialized(
            labels.join(chosen.withColumnRenamed("node", "root").hint("merge"), "root", "left")
            .select("node", F.coalesce("parent", "root").alias("root")), "labels")
        live = materialized(
            live.join(chosen.select(F.col("node").alias("a"), F.col("parent").alias("pa")).hint("merge"), "a")
            .join(chosen.select(F.col("node").alias("b"), F.col("parent").alias("pb")).hint("merge"), "b")
            .where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest.hint("merge"), "root").select("node", "component")
