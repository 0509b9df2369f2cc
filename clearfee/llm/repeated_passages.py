"""Removal of passages that occur more than once, by prefix-free parsing.

A passage is any string of ``length`` bytes; two of them are the same when
their bytes are.  To find the repeated ones without sorting every position of
the corpus:

1. Triggers, local minima of a rolling hash, cut each text into phrases.  All
   passages that contain the same trigger first begin in one phrase, so equal
   passages begin at the same place of phrases with the same core, the bytes
   after the trigger that all those passages cover.
2. Phrases are counted.  A core that occurs once holds nothing repeated, and a
   phrase that recurs with all that follows it is repeated from end to end.
   What is left is the dictionary: the distinct phrases that share a core with
   different ones, each taken from one text.
3. The passages of the dictionary are ranked by their content, bucket by
   bucket, which puts equal ones side by side, and the places of those found
   twice go back to their texts.  The order of a suffix array would do the
   same; only equality matters here, so ranks of fingerprints take its place.
   A core with very many different phrases is counted passage by passage
   instead, so that no bucket grows with it.

Defined cases: a null text is empty; texts shorter than a passage stay whole;
copies of a text count as occurrences of each other, and so do repeated rows;
bytes are judged on the input, not on what is left; other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.llm.batches import limit_batches
from clearfee.session import shared_folder
from clearfee.sources.tables import read_table

PASSAGE_BYTES = 200

# A passage's trigger is the least hash among its first REACH positions.
REACH = 160
GRAM = 8

# Phrases in one bucket of the dictionary, and the most that one core may bring.
BUCKET_PHRASES = 5_000
CORE_PHRASES = 20_000

MIX = np.uint64(0x9E3779B97F4A7C15)
FACTOR = 0xD1342543DE82EF95
LETTERS = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
LOW = np.uint64(0xFFFFFFFF)

PHRASES = "id long, tag int, at int, size int, core long, whole long"
PARTS = "core long, id long, tag int, at int, size int, asked boolean, bytes binary"
PASSAGES = "passage long, id long, tag int, at int, asked boolean"
PLACES = "id long, tag int, at int, size int"
CLEANED = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Powers:
    """Powers of the hash's factor and of its inverse, as far as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 2 * len(self.up))
            for name, factor in (("up", FACTOR), ("down", pow(FACTOR, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


POWERS = Powers()


class Fingerprints:
    """Hashes of any stretches of a byte string, from sums over its prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = POWERS.get(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return (found ^ (found >> np.uint64(32))) * MIX


def triggers(data: np.ndarray, length: int) -> np.ndarray:
    """Position of the trigger of the passage at each start."""
    grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)
    hashes = np.ascontiguousarray(grams).view("<u8").ravel() * MIX
    hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
    least = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return (least[:len(data) - length + 1] & LOW).astype(np.int64)


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, core and whole hash of each phrase."""
    trigger = triggers(data, length)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    size = np.diff(first, append=len(trigger))
    at = trigger[first]
    prints = Fingerprints(data)
    core = prints.of(at, at + length - REACH + 1)
    # The place of the trigger tells phrases apart that begin differently far from it.
    whole = prints.of(first, first + size - 1 + length) + (at - first).astype(np.uint64)
    return first, size, core.view(np.int64), whole.view(np.int64)


def find_phrases(length: int):
    """Phrases of the texts in (id, tag, text) batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags, found = [], [], []
            for i, tag, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) >= length:
                    found.append(phrases(data, length))
                    ids.append(i)
                    tags.append(tag)
            if found:
                counts = [len(f[0]) for f in found]
                first, size, core, whole = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(ids, np.int64), counts)),
                     pa.array(np.repeat(np.array(tags, np.int32), counts)),
                     pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(core), pa.array(whole)],
                    names=["id", "tag", "at", "size", "core", "whole"])
    return run


def cut_parts(length: int):
    """The bytes of a text's listed phrases, with all that their passages cover."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                data = row.text.encode()
                rows += [(p["core"], row.id, row.tag, p["at"], p["size"], p["asked"],
                          data[p["at"]:p["at"] + p["size"] - 1 + length]) for p in row.parts]
            yield pd.DataFrame(rows, columns=["core", "id", "tag", "at", "size", "asked", "bytes"])
    return run


def passages(parts: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every passage that begins in the parts, its part and its place there."""
    sizes = parts["size"].to_numpy(np.int64)
    begins = np.cumsum(parts["bytes"].map(len).to_numpy()) - parts["bytes"].map(len).to_numpy()
    part = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = begins[part] + place
    prints = Fingerprints(np.frombuffer(b"".join(parts["bytes"]), np.uint8))
    return prints.of(starts, starts + length), part, place


def repeated_in_bucket(length: int):
    """Places of the asked passages that occur twice in a bucket of the dictionary."""
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        ranks, part, place = passages(parts, length)
        order = np.argsort(ranks, kind="stable")
        same = ranks[order][1:] == ranks[order][:-1]
        twice = np.zeros(len(ranks), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        twice &= parts["asked"].to_numpy()[part]
        # Runs of neighbouring places become one row.
        index = np.flatnonzero(twice)
        opens = np.flatnonzero(np.concatenate(
            [[True], (np.diff(index) > 1) | (np.diff(part[index]) > 0)])) if len(index) else index
        chosen = parts.iloc[part[index[opens]]]
        return pd.DataFrame({"id": chosen["id"].to_numpy(), "tag": chosen["tag"].to_numpy(),
                             "at": chosen["at"].to_numpy() + place[index[opens]],
                             "size": np.diff(opens, append=len(index))})
    return run


def list_passages(length: int):
    """One row per passage of the parts, for cores with very many phrases."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts in batches:
            if len(parts):
                ranks, part, place = passages(parts, length)
                yield pd.DataFrame({
                    "passage": ranks.view(np.int64), "id": parts["id"].to_numpy()[part],
                    "tag": parts["tag"].to_numpy()[part], "at": parts["at"].to_numpy()[part] + place,
                    "asked": parts["asked"].to_numpy()[part]})
    return run


def remove_ranges(length: int):
    """Texts without the passages that begin at the given places."""
    def clean(text: str, places: list | None) -> tuple[int, int, int, bytes]:
        data = np.frombuffer(text.encode(), np.uint8)
        if places is None or not len(places):
            return len(data), 0, 0, data.tobytes()
        asked = {p["at"] for p in places if p["kind"] == 1}
        change = np.zeros(len(data) + 1, np.int64)
        for p in places:
            if p["kind"] == 2 or p["kind"] == 0 and p["at"] not in asked:
                change[p["at"]] += 1
                change[p["at"] + p["size"] - 1 + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        return (len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
                data[~gone].tobytes())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [clean(text, places) for text, places in zip(batch["text"], batch["places"])]
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out
    return run


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES,
                             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a passage that also begins anywhere else.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    value = F.coalesce(F.col(text), F.lit(""))
    # The tag tells rows with the same key and other texts apart.
    texts = documents.select(F.col(key).cast("long").alias("id"), F.hash(value).alias("tag"),
                             value.alias("text"))
    owner = ["id", "tag"]
    found = texts.mapInArrow(find_phrases(length), PHRASES)
    folder = f"{shared_folder(spark, 'repeated_passages')}/{uuid.uuid4().hex}"
    # Read from a table, the cores leave the join free to split a very common one.
    (found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
     .write.parquet(f"{folder}/cores"))
    found.join(spark.read.parquet(f"{folder}/cores"), "core").write.parquet(f"{folder}/phrases")
    shared = spark.read.parquet(f"{folder}/phrases")

    distinct = shared.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "tag", "at", "size")).alias("from"))
    open_cores = distinct.groupBy("core").agg(F.count("*").alias("phrases")).where("phrases > 1")
    distinct.join(open_cores, "core").select(
        "core", "from.*", (F.col("n") == 1).alias("asked"),
        (F.col("phrases") > CORE_PHRASES).alias("crowded")).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    sizes = {r.crowded: r["count"] for r in dictionary.groupBy("crowded").count().collect()}

    def parts(chosen: Column) -> DataFrame:
        listed = dictionary.where(chosen).groupBy(*owner).agg(
            F.collect_list(F.struct("core", "at", "size", "asked")).alias("parts"))
        return texts.join(listed.hint("shuffle_hash"), owner).mapInPandas(cut_parts(length), PARTS)

    buckets = max(sizes.get(False, 0) // BUCKET_PHRASES, 1)
    again = (parts(~F.col("crowded")).withColumn("bucket", F.pmod("core", F.lit(buckets)))
             .groupBy("bucket").applyInPandas(repeated_in_bucket(length), PLACES))
    if sizes.get(True):
        every = parts(F.col("crowded")).mapInPandas(list_passages(length), PASSAGES)
        twice = every.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
        again = again.unionAll(every.where("asked").join(twice, "passage")
                               .select(*owner, "at", F.lit(1).alias("size")))

    # Recurring phrases (0) but for those in question (1), and what was found there (2).
    places = (shared.select(*owner, "at", "size", F.lit(0).alias("kind"))
              .unionAll(dictionary.where("asked").select(*owner, "at", "size", F.lit(1)))
              .unionAll(again.select(*owner, "at", "size", F.lit(2)))
              .groupBy(*owner).agg(F.collect_list(F.struct("at", "size", "kind")).alias("places")))
    return (texts.join(places.hint("shuffle_hash"), owner, "left")
            .mapInPandas(remove_ranges(length), CLEANED).withColumnRenamed("id", key))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document of a corpus folder, as counts and a digest."""
    cleaned = remove_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
