"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, directly or not.

    ``links`` has the columns ``a`` and ``b``; nodes without links are not returned.
    Every round takes the smallest component among the neighbours and then that
    component's own component, so chains shrink by half or more.
    """
    both = saved(links.where("a != b").select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x"))
        .select("x.*").distinct(), "links")
    labels = saved(both.groupBy("node").agg(F.min("other").alias("other"))
                   .select("node", F.least("node", "other").alias("component")), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        better = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        of_component = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        stepped = saved(better.join(of_component, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("further", "component")).alias("component")), "components")
        labels = stepped.select("node", "component")
        if stepped.where("old != component").isEmpty():
            return labels
