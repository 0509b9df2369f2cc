"""Quality rules on repetition: how much of a text lies inside repeated word
n-grams and repeated lines.

Each text is judged alone, whole, in one pass over its words.  Rolling hashes
of several n-gram lengths are computed in numpy from the words' 64-bit hashes;
a length is only looked at when the shorter one had a repeat at all, since a
repeated n-gram contains repeated shorter ones.

Defined cases: a null or empty text has no words and fails; repeated rows are
judged alike; other columns of the input are ignored.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from clearfee.llm.batches import filter_texts, map_texts
from clearfee.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

# A text needs this many words, and at most this percentage of them inside
# repeated windows of WINDOW words.
MIN_WORDS = 50
WINDOW = 3
MAX_REPEAT_PERCENT = 50

# Largest share of a text's word characters inside later copies of an n-gram,
# by n, and inside later copies of a whole line.  One repeated sentence in a
# short text stays below them.
NGRAM_LIMITS = {5: 0.25, 7: 0.22, 10: 0.20}
LINE_LIMIT = 0.20

# Odd multiplier of the rolling hash (arithmetic is modulo 2^64).
BASE = np.uint64(0x9E3779B97F4A7C15)

FIELDS = [
    StructField("n_words", LongType()),
    StructField("word_chars", LongType()),
    StructField("n_symbols", LongType()),
    StructField("n_dup_lines", LongType()),
    StructField("n_repeat_words", LongType()),
    StructField("base_failed", BooleanType()),
    StructField("kept", BooleanType()),
    StructField("ngram_share", DoubleType()),
    StructField("line_share", DoubleType()),
]


def repeats(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the n-grams found twice or more, and of all but each one's first."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    same = ranked[1:] == ranked[:-1]
    later = np.zeros(len(grams), bool)
    later[order[1:][same]] = True
    every = later.copy()
    every[order[:-1][same]] = True
    return every, later


def covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Mask of the words inside the n-grams that begin at ``starts``."""
    change = np.zeros(len(starts) + n, np.int64)
    change[:len(starts)] += starts
    change[n:] -= starts
    return np.cumsum(change)[:len(starts) + n - 1] > 0


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their word characters."""
    seen: set[str] = set()
    count = chars = 0
    for line in text.split("\n"):
        if line in seen:
            count += 1
            chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    return count, chars


def measure(text: str) -> tuple:
    """The values of ``FIELDS`` for one text."""
    words = WORD.findall(text)
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    chars = int(lengths.sum())
    n_symbols = sum(map(text.count, SYMBOLS))
    n_dup_lines, line_chars = repeated_lines(text)
    n_repeat = 0
    shares = {}
    grams = hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    for size in range(2, max(NGRAM_LIMITS) + 1):
        if n < size:
            break
        grams = grams[:-1] * BASE + hashes[size - 1:]
        if size != WINDOW and size not in NGRAM_LIMITS:
            continue
        every, later = repeats(grams)
        if not later.any():
            break
        if size == WINDOW:
            n_repeat = int(covered(every, size).sum())
        if size in NGRAM_LIMITS:
            shares[size] = float(lengths[covered(later, size)].sum() / chars)
    failed = n < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n
    line_share = line_chars / chars if chars else 0.0
    kept = (not failed and line_share <= LINE_LIMIT
            and all(share <= NGRAM_LIMITS[size] for size, share in shares.items()))
    return (n, chars, n_symbols, n_dup_lines, n_repeat, failed, kept,
            max(shares.values(), default=0.0), line_share)


def score_repetition(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether it is kept."""
    return map_texts(documents, [key], text, FIELDS, lambda: measure)


def drop_repetitive(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the quality rules keep, with all their columns."""
    verdict = [field.name for field in FIELDS].index("kept")
    return filter_texts(documents, text, lambda value: measure(value)[verdict])


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdict for every document of a corpus folder."""
    return score_repetition(read_table(spark, root, "documents"))
