"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node is connected to: columns ``node`` and ``component``.

    Edges have no direction; edges with a null end and loops are left out.
    Each step takes the smallest label among the neighbours and then the label
    of that label, so stars take two steps and long chains few.  Labels are
    checkpointed after every step.
    """
    ends = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).filter("node <> other")
    links = materialize(ends.union(ends.select("other", "node")).distinct())
    labels = materialize(links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("component")))
    while True:
        known = labels.select(F.col("node").alias("other"), F.col("component").alias("low"))
        near = links.join(known, "other").groupBy("node").agg(F.min("low").alias("low"))
        new = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "low").alias("other"))
        labels = materialize(new.join(known, "other").select("node", F.least("other", "low").alias("component"), "was"))
        if labels.filter("component <> was").isEmpty():
            return labels.select("node", "component")
