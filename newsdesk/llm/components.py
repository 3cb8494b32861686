"""Connected components of links between numbered records, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link, component being the smallest node in reach.

    links: columns a and b. Each round gives a node the smallest label among itself and its
    neighbours, then the label of that label, so labels travel twice as far every time;
    rounds go on until no label changes. A round shuffles one small row per link, summed up
    before the shuffle, and is stored, so a lost executor costs one round at most.
    """
    links = links.filter("a != b").select("a", "b")
    both = materialize(links.union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = materialize(labels.withColumn("changed", F.lit(True)), "labels")
    while not labels.filter("changed").isEmpty():
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        stepped = stepped.join(further, "label").select(
            "node", F.least("label", "further").alias("label"), (F.least("label", "further") != F.col("old")).alias("changed")
        )
        labels = materialize(stepped, "labels")
    return labels.select("node", F.col("label").alias("component"))
