"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to its component's root: ``node``, ``root``.

    In each round every node joins its neighbour of the lowest random rank, itself included,
    and links are redrawn between the nodes that were joined.  Ranks are new each round, so
    chains shrink by a constant factor and the number of rounds grows with the logarithm of
    the longest chain.  A node with very many links only meets partial minima.  Each round is
    written to the shared folder; nothing but a row count reaches the driver.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        seed = len(steps)
        ranked = lambda column: F.struct(F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node"))
        both = links.select(F.col("a").alias("node"), ranked("b").alias("next")).unionByName(
            links.select(F.col("b").alias("node"), ranked("a").alias("next")))
        step = stored(both.groupBy("node").agg(F.min("next").alias("next"))
                      .select("node", F.least("next", ranked("node"))["node"].alias("up")), "joined-nodes")
        steps.append(step)
        up = lambda side: step.select(F.col("node").alias(side), F.col("up").alias(f"{side}_up"))
        moved = links.join(up("a"), "a").join(up("b"), "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
        links = stored(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = nodes.withColumn("root", F.col("node"))
    for step in steps:
        roots = (roots.join(step.select(F.col("node").alias("root"), "up"), "root", "left")
                 .select("node", F.coalesce("up", "root").alias("root")))
    return stored(roots, "components")
