"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearfee.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, of every linked id.

    ``links`` has columns ``a`` and ``b``.  Each round hangs every node's larger
    neighbours, then its smaller ones, under the least neighbour; the depth of
    the trees at least halves, so a few rounds do.  Neighbours are never
    gathered in one place: a node with very many takes part in joins that can
    be split.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        both = pairs.unionAll(pairs.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        large = (both.where("next > node").join(least, "node")
                 .select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct())
        # The largest neighbours themselves hang under nobody above.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select("low", "least")
        pairs = small.unionAll(least).toDF("high", "low").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .unionAll(pairs.select("low", "low")).distinct())
