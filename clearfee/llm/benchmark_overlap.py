"""Benchmark decontamination: which words of which documents also stand in a
benchmark item, by a prefix-filtered set join.

An item's windows are its runs of ten words; an item of fewer words is one
window.  A window occurs in a document only if each of its shingles of five
words does, so it is enough to look for one of them:

1. The item shingles are counted in all documents, which orders them by rarity.
   A window with a shingle that no document has is left out.
2. Each remaining window is posted under its rarest shingle, its prefix: where
   a text must match as a whole, one element of the prefix is enough.
3. Documents are joined to the windows on that shingle.  The window must lie
   within the document (its place and length decide), and its words must equal
   the document's.

Both readings of the documents test shingles against a bit mask of those of the
items, which has some 256 bits for each; only shingles found there leave their
document.  Documents that match the same items share one list of
them, so a passage common to many items and documents is not written out for
each pair.

Defined cases: a null text has no words; an item without words matches nothing;
an item without an id marks words but is not counted; repeated items count
once; repeated rows of documents each get their own result; an empty table of
items leaves all documents clean; columns that are not named are ignored.  A
very long text is one array of words in its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.session import ensure_checkpoint_dir
from clearfee.sources.tables import broadcast_if_bounded, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Everything but digits, letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bits of the mask per shingle sought, and its greatest size: 2^21 integers of
# 64 bits, 16 MB.  Beyond that more shingles pass it in vain, and none is lost.
BITS_PER_SHINGLE = 256
MOST_MASK_INTEGERS = 1 << 21

# Windows that are sent to all executors at most: some 200 bytes each.
MOST_BROADCAST_WINDOWS = 250_000


def words_of(text: Column) -> Column:
    """The words of a text, capital letters A-Z made small."""
    # For plain ASCII, the much faster ``lower`` gives the same.
    small = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(small, BETWEEN_WORDS), "")


def _starts(words: Column, length: Column, stride: int = 1) -> Column:
    """First places, from 0, of the runs of ``length`` words, or of every ``stride``-th."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))


def _part(array: Column, at: Column, length: Column) -> Column:
    """Up to ``length`` elements from place ``at`` on.  Unlike ``slice``, this does not
    read the whole array each time."""
    last = F.least(at + length, F.size(array)) - 1
    return F.transform(F.sequence(at, last), lambda place: F.get(array, place))


def _mark(hashes: Column, at: Column, size: Column, bits: int) -> Column:
    """Place of a shingle in a mask of ``bits`` bits, from its first, middle and last word."""
    ends = [at, at + F.shiftright(size, 1), at + size - 1]
    return F.xxhash64(*[F.get(hashes, place) for place in ends]).bitwiseAND(bits - 1)


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows: ``window`` (its words) and the sorted ids ``items``."""
    words = items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    # Here and below explodes are outer ones: from an inner one Spark derives a filter on
    # the array, into which it would copy the splitting of the text, for every element.
    runs = words.select("item", "words", length.alias("length")).select("item", F.explode_outer(F.transform(
        _starts(F.col("words"), F.col("length")),
        lambda at: _part(F.col("words"), at, F.col("length")))).alias("window"))
    return runs.where(F.size("window") > 0).groupBy("window").agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Every shingle of every window: ``window``, ``before`` (words ahead of the shingle),
    ``shingle`` (its hash), ``size`` and the hashes of its words."""
    size = F.least(F.size("window"), F.lit(shingle))
    hashed = windows.select("window", size.alias("size"),
                            F.transform("window", lambda word: F.xxhash64(word)).alias("hashes"))
    parts = hashed.select("window", "size", F.posexplode_outer(F.transform(
        _starts(F.col("hashes"), F.col("size")),
        lambda at: _part(F.col("hashes"), at, F.col("size")))).alias("before", "hashes"))
    return parts.withColumn("shingle", F.xxhash64("hashes"))


def shingle_mask(shingles: DataFrame) -> tuple[DataFrame, int]:
    """One row with a bit mask of ``shingles`` (size, hashes), and its number of bits."""
    count = shingles.count()
    integers = 1
    while integers < MOST_MASK_INTEGERS and integers * 64 < count * BITS_PER_SHINGLE:
        integers *= 2
    mark = _mark(F.col("hashes"), F.lit(0), F.col("size"), integers * 64)
    bits = shingles.select(mark.alias("mark")).groupBy(F.shiftright("mark", 6).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits"))
    # Every place of the mask, also those without a shingle.
    places = shingles.sparkSession.range(integers).join(bits, "id", "left")
    return places.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
                      ["bits"].alias("mask")), integers * 64


def sought_places(documents: DataFrame, shingles: DataFrame, strides: dict[int, int],
                  around: int = 0) -> DataFrame:
    """Add ``places`` to documents (words): the shingles that pass the mask of
    ``shingles``, each with its hash ``shingle``, its place ``at`` and, if ``around`` is
    given, the words ``near`` it: from place ``first``, that many before and after it begins.

    ``strides`` gives, per size of shingles, how many of them stand in a row wherever a
    window occurs.  A look at every so manieth place therefore rules out most documents.
    """
    mask, bits = shingle_mask(shingles)
    words, hashes = F.col("words"), F.col("hashes")

    def is_sought(mark: Column) -> Column:
        return F.getbit(F.get("mask", F.shiftright(mark, 6).cast("int")), mark.bitwiseAND(63).cast("int")) == 1

    def describe(at: Column, size: int) -> Column:
        first = F.greatest(at - around, F.lit(0))
        near = [first.alias("first"), _part(words, first, F.lit(2 * around)).alias("near")] if around else []
        return F.struct(F.xxhash64(_part(hashes, at, F.lit(size))).alias("shingle"), at.alias("at"), *near)

    def marks(size: int, stride: int) -> Column:
        # Mark and place of a shingle in one integer, so that it is hashed once.
        return F.transform(_starts(hashes, F.lit(size), stride), lambda at: F.shiftleft(
            _mark(hashes, at, F.lit(size), bits), 32).bitwiseOR(at.cast("long")))

    def places(size: int, stride: int) -> Column:
        some = F.exists(marks(size, stride), lambda mark: is_sought(F.shiftright(mark, 32)))
        found = F.filter(marks(size, 1), lambda mark: is_sought(F.shiftright(mark, 32)))
        found = F.when(some, found).otherwise(F.array().cast("array<bigint>"))
        return F.transform(found, lambda mark: describe(mark.bitwiseAND((1 << 32) - 1).cast("int"), size))

    return documents.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
                            mask.scalar().alias("mask")).select(
        *documents.columns, F.concat(*[places(*s) for s in strides.items()]).alias("places"))


def mark_overlap(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``spans`` (sorted first and last
    places, from 0, of the windows found) and ``items`` (sorted ids of their items)."""
    ensure_checkpoint_dir(documents.sparkSession)
    windows = item_windows(items, item_id, item_text, window).withColumn(
        "item_set", F.md5(F.array_join("items", ","))).checkpoint()
    parts = window_shingles(windows, min(shingle, window)).checkpoint()
    # At most as many sizes as a shingle has words; without items, any will do.
    strides = dict(sorted(parts.groupBy("size").agg(
        F.min(F.size("window") - F.col("size") + 1)).collect())) or {shingle: 1}
    shingles = parts.select("size", "hashes").distinct()
    texts = documents.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words"))

    counts = sought_places(texts, shingles, strides).select(
        F.explode_outer("places").alias("p")).where("p is not null").groupBy("p.shingle").count()
    rarest = parts.join(counts, "shingle", "left").groupBy("window").agg(F.min(F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "before", "shingle")).alias("rarest"))
    posted = rarest.where("rarest.count > 0").select("window", "rarest.*").join(
        windows.select("window", "item_set"), "window").checkpoint()

    rows = texts.withColumn("row", F.monotonically_increasing_id())
    n_words = F.coalesce(F.when(F.col("words").isNotNull(), F.size("words")), F.lit(0)).cast("long")
    placed = sought_places(rows, shingles, strides, window).select(
        "row", "doc_id", n_words.alias("n_words"), F.explode_outer("places").alias("p"))
    # Documents without a shingle sought meet no window and stay spread out.
    found = placed.select("row", "doc_id", "n_words", "p.at", "p.first", "p.near",
                          F.coalesce("p.shingle", F.xxhash64("row")).alias("shingle"))
    side = broadcast_if_bounded(posted.select("shingle", "before", "window", "item_set"),
                                posted.count(), MOST_BROADCAST_WINDOWS)
    start, length = F.col("at") - F.col("before"), F.size("window")
    within = (start >= 0) & (start + length <= F.col("n_words"))
    same = within & (F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("window"))
    results = found.join(side, "shingle", "left").select(
        "row", "doc_id", "n_words",
        F.when(same, F.struct(start.alias("first"), (start + length - 1).alias("last"))).alias("span"),
        F.when(same, F.col("item_set")).alias("item_set"),
    ).groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item_set")).alias("item_sets")).drop("row").checkpoint()

    # The items of each combination that occurs, written out once.
    hit = results.where(F.size("item_sets") > 0)
    sets = windows.select("item_set", "items").dropDuplicates(["item_set"])
    lists = hit.select("item_sets").distinct().select(
        "item_sets", F.explode("item_sets").alias("item_set")).join(sets, "item_set").groupBy("item_sets").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    clean = results.where(F.size("item_sets") == 0).select(
        "doc_id", "n_words", "spans", F.array().cast("array<string>").alias("items"))
    return hit.join(lists, "item_sets").select("doc_id", "n_words", "spans", "items").unionAll(clean)


def covered_words(spans: Column) -> Column:
    """Words inside any of the spans, which are sorted by their first word."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        F.greatest(seen["last"], span["last"]).alias("last"),
        (seen["words"] + F.greatest(span["last"] - F.greatest(seen["last"], span["first"] - 1), F.lit(0)))
        .alias("words")))["words"]


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a benchmark item, and the items."""
    marked = mark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return marked.withColumn("n_hit", covered_words(F.col("spans"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
