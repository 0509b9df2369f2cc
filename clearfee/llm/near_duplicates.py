"""Near-duplicate documents by an inverted join of MinHash signatures.

A document's set holds its distinct word shingles.  Documents with equal sets
form one class, and classes are compared in these steps:

1. Every class is posted under each coordinate-value pair of its signature.
   Pairs that no other class has cannot collide and are left out, and a class
   with too few others cannot reach the match threshold.
2. Of the rest, only the rarest pairs are kept (the prefix): two classes that
   collide in enough coordinates share at least one of them.
3. Classes that share a kept pair, directly or through others, form a cluster.
   Within a cluster, collisions are counted for blocks of classes at a time;
   pairs above the match threshold are confirmed on the full sets.  Pairs that
   are already connected are skipped, so a block yields at most one link per
   class, however many copies it holds.
4. The connected components of the links are the groups of near-duplicates.

The match threshold is so low that a pair at the similarity limit falls below
it once in 100,000 times.

Defined cases: a document without words, or without text, has an empty set and
is linked with nothing; with fewer words than a shingle takes, all words are
its one shingle; repeated rows and keys belong to one group; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from clearfee.llm.batches import map_texts
from clearfee.llm.components import connected_components
from clearfee.session import ensure_checkpoint_dir
from clearfee.sources.tables import read_table

# Distinct words whose hashes a worker remembers.  They take up to 200 bytes each,
# and workers keep them for later jobs; more do not make it faster.
MOST_REMEMBERED = 100_000

COORDINATES = 32
MISS_CHANCE = 1e-5

# Shingles in one block of a cluster, about: 8 bytes each.
BLOCK_SHINGLES = 500_000

BASE = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(20).integers(1, 1 << 63, COORDINATES, np.uint64) | np.uint64(1)
PLACES = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``size`` words."""
    words = text.encode().lower().split()  # on bytes: only A-Z and ASCII white space
    count = len(words)
    if not count:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, count)
    size = min(size, count)
    grams = np.full(count - size + 1, size, np.uint64)
    for at in range(size):
        grams = grams * BASE + hashes[at:count - size + 1 + at]
    return np.unique((grams ^ (grams >> np.uint64(29))) * BASE)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least 32-bit hash by each coordinate, with the coordinate's number above it."""
    least = [(shingles * factor >> np.uint64(32)).min() for factor in FACTORS]
    return (np.array(least, np.uint64) | PLACES).view(np.int64)


def match_threshold(percent: int) -> int:
    """Most coordinates that a pair at the limit still shares, but for ``MISS_CHANCE``."""
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if below > MISS_CHANCE:
            return max(matches, 1)
    return COORDINATES


def sketch(size: int) -> Callable[[], Callable[[str], tuple]]:
    def describe(text: str) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles)
    return lambda: describe


def clusters(classes: DataFrame, threshold: int) -> DataFrame:
    """Classes that could be linked: ``id`` and ``component`` (the cluster)."""
    posted = classes.select("id", F.explode("signature").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    kept = (posted.join(shared, "pair").groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
            .where(F.size("pairs") >= threshold)
            .select("id", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - threshold + 1)).alias("p"))
            .select("id", F.col("p.pair").alias("pair"))).checkpoint()
    leaders = kept.groupBy("pair").agg(F.min("id").alias("a")).checkpoint()
    return connected_components(kept.join(leaders, "pair").select("a", F.col("id").alias("b")))


def link_block(percent: int, threshold: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links within one pair of blocks, as a forest."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        marks = np.stack(rows["signature"].to_numpy())
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        group = np.arange(len(ids))
        links = []
        for row in range(1, len(ids)):
            # Only earlier classes in other groups, similar in size and signature.
            fits = (group[:row] != group[row]) & (
                100 * np.minimum(sizes[:row], sizes[row]) >= percent * np.maximum(sizes[:row], sizes[row]))
            near = np.flatnonzero(fits)
            near = near[(marks[near] == marks[row]).sum(axis=1) >= threshold]
            if not len(near):
                continue
            own = np.zeros(len(values), bool)
            own[flat[starts[row]:starts[row] + sizes[row]]] = True
            shared = np.array([np.count_nonzero(own[flat[starts[i]:starts[i] + sizes[i]]]) for i in near])
            for other in near[100 * shared >= percent * (sizes[near] + sizes[row] - shared)]:
                if group[other] != group[row]:
                    links.append((ids[other], ids[row]))
                    group[group == group[other]] = group[row]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def group_near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every document: ``key``, ``n_shingles`` and ``component_id``, the
    least key of its group.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` percent of their union.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    threshold = match_threshold(percent)
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = map_texts(texts, ["id"], "text", [
        StructField("n_shingles", LongType()), StructField("class", BinaryType()),
        StructField("signature", ArrayType(LongType()))], sketch(size)).checkpoint()
    classes = (sketches.where("class IS NOT NULL").groupBy("class")
               .agg(F.min("id").alias("id"), F.first("signature").alias("signature"),
                    F.first("n_shingles").alias("n_shingles"))).checkpoint()
    grouped = clusters(classes, threshold).join(
        classes.select("id", "signature", "n_shingles"), "id").checkpoint()
    blocks = (grouped.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")))
    members = (grouped.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    full_sets = map_texts(
        texts.join(members.drop("n_shingles").hint("shuffle_hash"), "id"),
        ["id", "component", "blocks", "block", "signature"], "text",
        [StructField("shingles", BinaryType())], lambda: lambda t: (shingle_set(t, size).tobytes(),))
    # Each block meets each other block, and itself, in one group.
    met = full_sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (met.groupBy("component", F.least("block", "other").alias("one"),
                         F.greatest("block", "other").alias("two"))
             .applyInPandas(link_block(percent, threshold), "a long, b long"))
    components = connected_components(links)
    of_class = (classes.select("class", "id").join(components, "id", "left")
                .select("class", F.coalesce("component", "id").alias("component_id")))
    return (sketches.join(of_class, "class", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One document of each group, with all its columns; ``options`` as for
    ``group_near_duplicates``.  Rows without a key stay."""
    groups = group_near_duplicates(documents, key=key, **options)
    others = groups.where(F.col(key) != F.col("component_id")).select(key)
    left = documents.join(others.hint("shuffle_hash"), key, "left_anti")
    if groups.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty():
        return left
    return left.where(F.col(key).isNotNull()).dropDuplicates([key]).unionAll(
        left.where(F.col(key).isNull()))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of a corpus folder's documents whose three-word shingles agree to 85 %."""
    found = group_near_duplicates(read_table(spark, root, "documents"), percent=85, size=3)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
