"""Connected components of a table of links, computed by Spark joins.

Every node takes the smallest label among its neighbours' and its own, then the
label of its label, until nothing changes. Labels reach far nodes in doubling
steps, so long chains need few rounds. Each round's labels are a written table:
both sides of every join are plain scans, and adaptive execution can split the
partitions of hub nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.staging import Stages


def connected_components(links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """(node, label) of every node in ``links`` (a, b); the label is the component's smallest node.

    Repeated links and links of a node with itself are allowed; no links give no rows.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stages.keep(f"{name}-edges", both.distinct())
    labels = stages.keep(f"{name}-labels-0", edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("a"), F.min("b")).alias("label")))
    total, turn = _total(labels), 0
    while total is not None:
        turn += 1
        near = edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        lowest = stages.keep(f"{name}-near-{turn}", near.unionByName(labels).groupBy("node").agg(
            F.min("label").alias("label")))
        up = lowest.select(F.col("node").alias("label"), F.col("label").alias("top"))
        labels = stages.keep(f"{name}-labels-{turn}", lowest.join(up, "label").select(
            "node", F.col("top").alias("label")))
        # Labels only ever fall, so an equal sum means that none changed.
        before, total = total, _total(labels)
        if total == before:
            break
    return labels


def _total(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
