"""Connected components of a graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links(a, b)``; label is the smallest id of its component.

    Each turn takes the smallest label among neighbours, then the label of that label, so long
    chains shorten fast; turns end when nothing changes. No component is ever held in one task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))
    labels = stored(labels.select("id", F.least("id", "label").alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        moved = labels.join(near, "id").select("id", F.least("label", "near").alias("via"), F.col("label").alias("old"))
        jump = labels.select(F.col("id").alias("via"), F.col("label").alias("next"))
        moved = stored(moved.join(jump, "via").select("id", F.least("via", "next").alias("label"), "old"))
        labels = moved.select("id", "label")
        if moved.filter("label <> old").isEmpty():
            return labels
