"""The top of every node's chain of parents, however long the chain is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def with_top(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(``node``, ``top``) for every distinct node: the ancestor without a known parent, or the
    smallest node of the loop that the way up runs into.

    Every turn doubles how far up each node looks, so a chain of a million takes twenty joins.
    Beside the node it has reached, a node keeps the smallest one on its way there; once the way
    is longer than all nodes that have reached no top, that covers the whole loop. A node listed
    several times counts once, with its smallest parent; NULL nodes are left out.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = nodes.filter(F.col(node).isNotNull()).groupBy(F.col(node).alias("id")).agg(F.min(parent).alias("up"))
    known = links.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    at = F.when(F.col("known"), F.col("up")).otherwise(F.col("id"))
    state = links.join(known, "up", "left").select("id", at.alias("at"), F.col("id").alias("least"), (at == F.col("id")).alias("done")).checkpoint()
    reach = 1
    while True:
        ahead = state.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("least").alias("next_least"), F.col("done").alias("next_done"))
        if state.filter(~F.col("done")).count() <= reach:
            top = F.when(F.col("done"), F.col("at")).otherwise(F.col("next_least"))
            return state.join(ahead, "at").select(F.col("id").alias(node), top.alias("top"))
        state = state.join(ahead, "at").select(
            "id", F.col("next").alias("at"), F.least("least", "next_least").alias("least"), F.col("next_done").alias("done")).checkpoint()
        reach *= 2
