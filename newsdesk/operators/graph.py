"""Connected components of a bipartite node-key graph, as iterated DataFrame joins.

Nodes (e.g. article URLs) are linked when they share a key (e.g. a normalized headline).
Links are never expanded into node pairs: each round sends the smallest label of a key's
nodes to the key (a grouped min) and back to its nodes, then jumps each label to its
label's label. Labels only shrink and always name a node of the same component, so at the
fixpoint every node carries the smallest node of its component. Grouped mins aggregate on
the map side, so a key or component holding a large share of the graph stays balanced;
lineage is cut every round by writing the labels as a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.session import materialize


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component.

    nodes: one column 'node'; edges: columns 'node' and 'key'. Nodes without edges are
    their own component. Only keys shared by two or more nodes can link anything, so the
    rounds run on that subgraph alone; every other node is a component by itself.
    """
    e = edges.select("node", "key").distinct()
    linking = e.groupBy("key").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1).select("key")
    e = materialize(e.join(linking, "key", "left_semi"), "components_edges")
    labels = e.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        key_min = e.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        via_key = e.join(key_min, "key").groupBy("node").agg(F.min("kl").alias("cand"))
        stepped = labels.join(via_key, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        # Pointer jumping: a label's own label is in the same component and no larger.
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        labels = materialize(
            stepped.join(hop, "label", "left").select(
                "node", "old", F.least("label", F.coalesce("label2", "label")).alias("label")
            ),
            "components_labels",
        )
        if labels.filter(F.col("label") != F.col("old")).limit(1).count() == 0:
            all_nodes = nodes.select("node").distinct()
            return all_nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
        labels = labels.select("node", "label")
