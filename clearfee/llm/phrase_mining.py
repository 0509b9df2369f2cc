"""Phrases whose words stand together more often than each part alone, counted
without loss in compact counting filters.

1. Texts become blocks: per task and language, the distinct words with their
   counts, and the sequence of their places in that list.
2. Words that occur often enough to be part of a phrase get dense ids, which are
   sent back to the blocks.  Each block receives only its own words' ids.
3. In each block, the ids of two to four words in a row are packed into an
   integer and permuted so that the result spreads evenly and can be undone.
   Its highest bits, the quotient, name a filter; the rest, the remainder, is
   kept in full, as the sorted differences take few bytes.
4. The blocks' filters of one quotient are merged and yield the frequent phrases.
   There are as many quotients as the language's words need.

Every cut of a phrase in two is scored by how often the parts meet; the lowest
score counts.  A phrase that mostly occurs inside a longer one is dropped.

Defined cases: a null text is empty; a null language is ``und``; equal scores and
counts are ordered by the phrase; repeated rows count again; an empty table
gives no rows; columns that are not named are ignored.  A very long text is cut
by Arrow's limit on batches only, so it is one block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearfee.llm.dataset_manifest import rank_rows
from clearfee.session import ensure_checkpoint_dir, shared_folder
from clearfee.sources.tables import broadcast_if_bounded, read_table

MOST_WORDS = 4
LEAST_COUNT = 30
SCORE_SCALE = 2_000_000
# A phrase is dropped if a longer one holds this share (per cent) of its occurrences.
CONTAINED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

# Words of a language per quotient, about: what one task merges at a time.
WORDS_PER_FILTER = 4_000_000

# Marks between pieces of a text become line breaks, which no word holds.
MARKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(MARKS + b"\t", b"\n" * len(MARKS) + b" ")

BLOCK_SCHEMA = ("block long, lang string, n_words long, words array<struct<place:int,word:string,count:long>>, "
                "sequence binary")
FILTER_SCHEMA = "lang string, size int, quotient int, quotients int, head binary, tail binary, counts binary"
PHRASE_SCHEMA = "lang string, words array<int>, count long"

# An odd factor permutes the integers below any power of two; its inverse undoes it.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


# ---------------------------------------------------------------- blocks of words

def read_block(texts: list[bytes | None]) -> tuple[pa.StructArray, np.ndarray]:
    """Distinct words (place, word, count) of the texts, and the sequence of their
    places; 0 stands between pieces."""
    joined = b"\n".join(t or b"" for t in texts).lower().translate(PIECES).replace(b"\n", b" \n ")
    # On bytes, ``lower`` changes A-Z alone.
    pieces = pa.array([b"\n " + joined], pa.large_binary()).cast(pa.large_string())
    found = pc.split_pattern(pieces, " ").flatten()
    coded = found.filter(pc.not_equal(found, "")).dictionary_encode()
    places = coded.indices.to_numpy()
    # The first piece begins with a line break, so that has place 0.
    words = coded.dictionary.slice(1)
    counts = np.bincount(places, minlength=len(words) + 1)[1:]
    listed = pa.StructArray.from_arrays(
        [pa.array(np.arange(1, len(words) + 1, dtype=np.int32)), words.cast(pa.string()), pa.array(counts)],
        ["place", "word", "count"])
    return listed, places.astype(np.uint64)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block per batch and language (columns lang, text)."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in batch.column(0).unique():
            part = batch.filter(pc.equal(batch.column(0), lang))
            words, sequence = read_block(part.column(1).cast(pa.binary()).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([lang.as_py()]), pa.array([np.count_nonzero(sequence)]), lists,
                 pa.array([pack(sequence)])],
                ["block", "lang", "n_words", "words", "sequence"])
            number += 1


# ---------------------------------------------------------------- counting filters

def permute(keys: np.ndarray, width: int) -> np.ndarray:
    """Spread integers of ``width`` bits evenly over that width, one to one."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    keys = keys * FACTOR & mask
    return (keys ^ keys >> half) * FACTOR & mask


def restore(keys: np.ndarray, width: int) -> np.ndarray:
    """Undo ``permute``."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    keys = keys * INVERSE & mask
    return (keys ^ keys >> half) * INVERSE & mask


def pack(values: np.ndarray) -> bytes:
    """Integers in as few bytes each as the largest one needs, which come first."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    """Undo ``pack``."""
    values = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    wide = np.zeros((len(values), 8), np.uint8)
    wide[:, :data[0]] = values
    return wide.view("<u8").ravel()


def tally(head: np.ndarray, tail: np.ndarray | None, counts: np.ndarray | None = None) -> tuple:
    """Distinct keys in order, with the sums of their counts (default: 1 each)."""
    if tail is None and counts is None:
        head = np.sort(head)
    else:
        # Stable, hence quick on filters that are sorted already.
        order = np.argsort(head, kind="stable") if tail is None else np.lexsort((tail, head))
        head, tail = head[order], None if tail is None else tail[order]
        counts = None if counts is None else counts[order]
    new = head[1:] != head[:-1]
    if tail is not None:
        new |= tail[1:] != tail[:-1]
    at = np.flatnonzero(np.concatenate(([True], new)))[:len(head)]
    if counts is None:
        sums = np.diff(at, append=len(head))
    else:
        sums = np.add.reduceat(counts, at) if len(at) else counts
    return head[at], None if tail is None else tail[at], sums.astype(np.uint64)


def word_split(size: int, bits: int) -> tuple[int, int]:
    """How many of ``size`` words go into the head of a key, and how many into its tail."""
    head = min(size, 64 // bits)
    return head, size - head


def join_words(ids: np.ndarray, starts: np.ndarray, first: int, count: int, bits: int) -> np.ndarray:
    """``count`` word ids in a row, from ``first`` words after the starts, in one integer."""
    keys = np.zeros(len(starts), np.uint64)
    for at in range(first, first + count):
        keys = keys << np.uint64(bits) | ids[starts + at]
    return keys


def fill_filters(bits: int, sizes: range):
    """Per block (lang, quotients, sequence, words), its filters of phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            lang, quotients = row.column(0)[0].as_py(), row.column(1)[0].as_py()
            places = unpack(row.column(2)[0].as_buffer())
            known = row.column(3)[0].values
            table = np.zeros(int(places.max(initial=0)) + 1, np.uint64)
            table[known.field("place").to_numpy()] = known.field("id").to_numpy()
            ids = table[places]
            starts = np.flatnonzero(ids)
            for size in sizes:
                # Longer phrases begin where shorter ones do.
                starts = starts[starts + size <= len(ids)]
                starts = starts[ids[starts + (size - 1)] > 0]
                if size < 2 or not len(starts):
                    continue
                in_head, in_tail = word_split(size, bits)
                width = in_head * bits
                head = join_words(ids, starts, 0, in_head, bits)
                tail = join_words(ids, starts, in_head, in_tail, bits) if in_tail else None
                if in_tail:
                    head ^= permute(tail, 64) >> np.uint64(64 - width)
                head, tail, counts = tally(permute(head, width), tail)
                rest = np.uint64(max(width - (quotients.bit_length() - 1), 0))
                quotient = head >> rest
                cuts = np.flatnonzero(np.diff(quotient, prepend=quotient[0] + np.uint64(1))).tolist()
                for a, b in zip(cuts, [*cuts[1:], len(head)]):
                    remainder = head[a:b] - (quotient[a] << rest)
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang], "size": pa.array([size], pa.int32()),
                        "quotient": pa.array([int(quotient[a])], pa.int32()),
                        "quotients": pa.array([quotients], pa.int32()),
                        "head": [pack(np.diff(remainder, prepend=np.uint64(0)))],
                        "tail": pa.array([pack(tail[a:b]) if in_tail else None], pa.binary()),
                        "counts": [pack(counts[a:b])]})
    return run


def merge_filters(bits: int, least: int):
    """Merge all filters of one quotient; returns the phrases counted at least ``least`` times.

    Columns: lang, size, quotient, quotients, head, tail, counts.
    """
    def run(filters: pa.Table) -> pa.Table:
        lang, size, quotient, quotients = (filters.column(i)[0].as_py() for i in range(4))
        in_head, in_tail = word_split(size, bits)
        width = in_head * bits
        heads = np.concatenate([np.cumsum(unpack(x), dtype=np.uint64) for x in filters["head"].to_pylist()])
        tails = np.concatenate([unpack(x) for x in filters["tail"].to_pylist()]) if in_tail else None
        counts = np.concatenate([unpack(x) for x in filters["counts"].to_pylist()])
        head, tail, counts = tally(heads, tails, counts)
        often = counts >= least
        rest = max(width - (quotients.bit_length() - 1), 0)
        head = restore(head[often] + np.uint64(quotient << rest), width)
        if in_tail:
            tail = tail[often]
            head ^= permute(tail, 64) >> np.uint64(64 - width)
        mask = np.uint64((1 << bits) - 1)
        words = [part >> np.uint64(bits * at) & mask
                 for part, held in ((head, in_head), (tail, in_tail)) for at in range(held - 1, -1, -1)]
        flat = np.stack(words, 1).astype(np.int32).ravel()
        offsets = np.arange(0, len(flat) + 1, size, dtype=np.int32)
        return pa.table({
            "lang": pa.array([lang] * len(head), pa.string()),
            "words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            "count": pa.array(counts[often].astype(np.int64))})
    return run


# ---------------------------------------------------------------- phrases

def count_phrases(documents: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT,
                  most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Everything that occurs at least ``least`` times: phrases of one to ``most_words``
    words (lang, words as ids, count), the words themselves (lang, id, word), and the
    number of words per language (lang, n)."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    # A written table rather than a checkpoint: words and sequences are read apart.
    folder = f"{shared_folder(spark, 'word_blocks')}/{uuid.uuid4().hex}"
    rows.mapInArrow(read_blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(folder)
    blocks = spark.read.parquet(folder)
    held = blocks.select("block", "lang", F.inline("words"))
    langs = blocks.groupBy("lang").agg(F.sum("n_words").alias("n")).where("n > 0").checkpoint()
    counts = held.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    words = rank_rows(counts.where(F.col("count") >= least).withColumnRenamed("lang", "tree"), ["word"]).select(
        F.col("tree").alias("lang"), (F.col("rank") + 1).cast("int").alias("id"), "word", "count").checkpoint()
    bits = int(words.agg(F.max("id")).first()[0] or 1).bit_length()

    ids = held.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("ids"))
    # As many filters as the language's words need: a power of two.
    quotients = langs.select("lang", F.expr(
        f"cast(power(2, ceil(log2(greatest(n / {WORDS_PER_FILTER}, 1)))) as int)").alias("quotients"))
    filters = blocks.select("block", "lang", "sequence").join(
        broadcast_if_bounded(quotients, langs.count()), "lang").join(ids, "block").select(
        "lang", "quotients", "sequence", "ids").mapInArrow(fill_filters(bits, range(1, most_words + 1)), FILTER_SCHEMA)
    merged = filters.groupBy("lang", "size", "quotient").applyInArrow(merge_filters(bits, least), PHRASE_SCHEMA)
    single = words.select("lang", F.array("id").alias("words"), "count")
    return merged.unionAll(single).checkpoint(), words.select("lang", "id", "word"), langs


def _runs(words: Column, least: int, most: int) -> Column:
    """All runs of ``least`` to ``most`` words of a phrase that leave some word out."""
    return F.filter(F.flatten(F.transform(F.sequence(F.lit(1), F.size(words)), lambda at: F.transform(
        F.sequence(F.lit(least), F.lit(most)), lambda length: F.when(
            (at + length - 1 <= F.size(words)) & (length < F.size(words)), F.slice(words, at, length))))),
        lambda run: run.isNotNull())


def mine_phrases(documents: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT,
                 most_words: int = MOST_WORDS, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The best ``top`` phrases of each language: lang, rank, phrase, a (its count), l and r
    (those of its parts at the weakest cut), n (words of the language) and score."""
    counted, words, langs = count_phrases(documents, lang, text, least, most_words)
    phrases = counted.where(F.size("words") > 1).select("lang", "words", F.col("count").alias("a"))

    # The longest share of each phrase's occurrences that lies inside one longer phrase.
    inside = phrases.where(F.size("words") > 2).select(
        "lang", F.col("a").alias("longer"), F.explode(_runs(F.col("words"), 2, most_words - 1)).alias("words"),
    ).groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    free = phrases.join(inside, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * CONTAINED_PERCENT)).drop("longer")

    cuts = free.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"),
                       F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    left = counted.select("lang", F.col("words").alias("first"), F.col("count").alias("l"))
    right = counted.select("lang", F.col("words").alias("rest"), F.col("count").alias("r"))
    # In decimals, since the product may pass 64 bits; ``div`` drops the fraction.
    score = F.expr(f"cast(a as decimal(20,0)) * {SCORE_SCALE} div cast(l + r as decimal(20,0))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # First with all ties, so that only few phrases have to be spelled out.
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    kept = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    spelled = kept.select("*", F.posexplode("words").alias("at", "id")).join(words, ["lang", "id"]).groupBy(
        "lang", "words", "a", "cut").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ")
                                         .alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(
        langs, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                              "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return mine_phrases(read_table(spark, root, "documents"))
