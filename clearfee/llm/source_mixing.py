"""Mixing sources to target weights by fair scheduling of blocks.

Each source is cut into blocks of equal length.  With target weight ``w``, its
``j``-th block (from 0) may go out from slot ``j / w`` on and is due by slot
``(j + 1) / w``; the due block with the earliest deadline takes each slot.  All
deadlines are met, so at every slot each source has had its weight's share of
the slots to within less than one block.

Weights are whole numbers of slots in a period, so the schedule repeats: one
period of fixed length is planned ahead, and every block finds its slot by a
join with that plan.  When a source runs out, its slots fall away and the rest
goes on in proportion.  No document is dropped or repeated.

A document's place in its source is a sum over all documents before it.  Each
source is dealt into as many buckets as the square root of its documents, so
neither a bucket nor the list of buckets of the largest source is long.

Defined cases: documents without a source form the source ``""``; a null text
has length 0; repeated rows share the place of the first; an empty table gives
an empty mix; other columns are ignored.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearfee.session import ensure_checkpoint_dir
from clearfee.sources.tables import read_table

# Characters in a block.
BLOCK_CHARS = 50_000

# Slots in a period, and so the resolution of the weights.
PERIOD = 1_000

# Without given weights, a source counts by this power of its length: 1 keeps
# the corpus as it is, 0 makes all sources equal.
SMOOTHING = 0.5

PLAN_SCHEMA = "array<struct<source: string, turn: int, turns: int, slot: int>>"


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Slots of each source in a period, at least one, by largest remainder."""
    total = sum(weights.values())
    spare = period - len(weights)
    exact = {source: spare * weight / total for source, weight in weights.items()}
    shares = {source: 1 + int(share) for source, share in exact.items()}
    left = period - sum(shares.values())
    for source in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:left]:
        shares[source] += 1
    return shares


def plan_period(shares: dict[str, int]) -> list[tuple[str, int, int, int]]:
    """Earliest deadline first over one period: (source, turn, turns, slot)."""
    period = sum(shares.values())
    # Release and deadline of a source's turn, in slots.
    waiting = [(0, source, 0) for source in shares]
    heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    plan = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, turn = heappop(waiting)
            heappush(ready, (-(-(turn + 1) * period // shares[source]), source, turn))
        _, source, turn = heappop(ready)
        plan.append((source, turn, shares[source], slot))
        if turn + 1 < shares[source]:
            heappush(waiting, ((turn + 1) * period // shares[source], source, turn + 1))
    return plan


def place_in_source(sized: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds ``start``, the characters of the source before each document.

    The order is by a hash of the key, which shuffles the documents.
    """
    unit = F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))
    dealt = (sized.withColumn("order", F.xxhash64("key"))
             # One row per source; the caller has listed the sources for the plan.
             .join(F.broadcast(totals.select("source", F.ceil(F.sqrt("documents")).alias("buckets"))),
                   "source")
             .withColumn("bucket", F.floor(unit * F.col("buckets"))).drop("buckets"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("source", "bucket").agg(F.sum("chars").alias("sum"))
             .withColumn("base", F.coalesce(F.sum("sum").over(before), F.lit(0))).drop("sum"))
    within = (Window.partitionBy("source", "bucket").orderBy("order", "key")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("inside", F.coalesce(F.sum("chars").over(within), F.lit(0)))
            .join(bases, ["source", "bucket"])
            .select("key", "source", "chars", (F.col("base") + F.col("inside")).alias("start")))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None,
                key: str = "doc_id", source: str = "source", length: Column | None = None,
                block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """Slot of every document in the mix: ``key``, ``source``, ``chars``,
    ``start`` (in its source), ``block`` (of its source) and ``slot``.

    Sorting by ``slot`` and ``start`` gives the mix.  ``weights`` are the target
    weights by source and must name every source; sources are a short list, and
    a period needs at least a slot for each.  ``length`` measures a document
    (default: characters of ``text``).
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    measured = F.length("text") if length is None else length
    sized = documents.select(F.col(key).alias("key"), F.coalesce(source, F.lit("")).alias("source"),
                             F.coalesce(measured, F.lit(0)).cast("long").alias("chars")).checkpoint()
    totals = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("chars").alias("sum"))
    if weights is None:
        weights = {row.source: max(row["sum"], 1) ** SMOOTHING for row in totals.collect()}
    plan = plan_period(whole_shares(weights, max(period, len(weights)))) if weights else []
    columns = ("source", "turn", "turns", "slot")
    planned = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([dict(zip(columns, row)) for row in plan])), PLAN_SCHEMA)))
    turns = planned.groupBy("source").agg(F.first("turns").alias("turns"))
    blocks = (place_in_source(sized, totals)
              .withColumn("block", F.floor(F.col("start") / block_chars))
              .join(F.broadcast(turns), "source")  # at most one row per slot of the period
              .withColumn("turn", (F.col("block") % F.col("turns")).cast("int")))
    placed = blocks.join(F.broadcast(planned.drop("turns")), ["source", "turn"])
    return placed.select(
        F.col("key").alias(key), "source", "chars", "start", "block",
        (F.floor(F.col("block") / F.col("turns")) * len(plan) + F.col("slot")).alias("slot"))


def sort_by_mix(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents, with all their columns, in the order of the mix; ``options``
    as for ``mix_sources``.  Repeated keys stay together, rows without a key come first."""
    mixed = mix_sources(documents, key=key, **options)
    order = mixed.groupBy(F.col(key).alias("mixed_key")).agg(F.min(F.struct("slot", "start")).alias("mix_place"))
    joined = documents.join(order.hint("shuffle_hash"), F.col(key) == F.col("mixed_key"), "left")
    return (joined.repartitionByRange("mix_place").sortWithinPartitions("mix_place")
            .drop("mixed_key", "mix_place"))


def mix_order(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document of a corpus folder in the mix of its sources."""
    return mix_sources(read_table(spark, root, "documents"))
