"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage
    and lets later steps survive lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``links (a long, b long)`` with the smallest node it can
    reach, as ``(node, label)``.

    Each round hooks every node to its smallest neighbour, follows the hooks to
    their roots and keeps the links between different roots. Rounds at least halve
    the number of unfinished nodes, so their count grows with its logarithm.
    """
    spark: SparkSession = links.sparkSession
    both = lambda e: e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = store(links.filter("a != b").select("a", "b").distinct(), f"{folder}/links-0")
    labels, turn = None, 0
    while not left.isEmpty():
        turn += 1
        hooks = both(left).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")) \
            .select("node", F.least("node", "b").alias("label"))
        roots = _follow(store(hooks, f"{folder}/hooks-{turn}-0"), f"{folder}/hooks-{turn}")
        labels = roots if labels is None else store(_relabel(labels, roots), f"{folder}/labels-{turn}")
        to = lambda c: roots.select(F.col("node").alias(c), F.col("label").alias(f"{c}_root"))
        left = store(left.join(to("a"), "a").join(to("b"), "b").filter("a_root != b_root")
                     .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), f"{folder}/links-{turn}")
    return labels if labels is not None else spark.createDataFrame([], "node long, label long")


def _follow(hooks: DataFrame, folder: str) -> DataFrame:
    """Replace each hook by the root at the end of its chain, doubling the length
    followed in each step."""
    step = 0
    while True:
        step += 1
        further = hooks.select(F.col("node").alias("label"), F.col("label").alias("next"))
        longer = store(hooks.join(further, "label", "left")
                       .select("node", F.coalesce("next", "label").alias("label"),
                               (F.col("next") != F.col("label")).alias("moved")), f"{folder}-{step}")
        hooks = longer.select("node", "label")
        if longer.filter("moved").isEmpty():
            return hooks


def _relabel(labels: DataFrame, roots: DataFrame) -> DataFrame:
    further = roots.select(F.col("node").alias("label"), F.col("label").alias("root"))
    return labels.join(further, "label", "left").select("node", F.coalesce("root", "label").alias("label"))
