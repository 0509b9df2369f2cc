"""Landed clearing files as Spark rows.

``landing_line`` holds one row per physical line: ``file_id``, ``line_no``
(0-based position in the file), ``client_id``, ``landed_at`` and the raw
Latin-1 bytes.  A file landed twice has every row twice; rows sharing
``(file_id, line_no)`` are one line.

Width normalisation: the first non-empty line of a file decides its format.
168-byte files are kept as they are, 170-byte files lose characters 3-4 on
every line, and files of any other width yield no lines (they are reported).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_WIDTH = 168
WIDE_LINE_WIDTH = 170

# Consecutive line numbers that one task orders together; a file spreads
# over as many chunks as it has multiples of this many lines.
CHUNK_LINES = 1 << 20


def file_widths(landing: DataFrame) -> DataFrame:
    """One row per landed file: its client and the width of its first
    non-empty line (null when every line is empty).

    A plain aggregation with map-side partial aggregation, so a file holding
    a large share of all lines costs no more than any other.
    """
    first_ord = F.when(F.octet_length("line") > 0, F.col("line_no"))
    return landing.groupBy("file_id").agg(
        F.min_by(F.octet_length("line"), first_ord).alias("width"),
        F.min("client_id").alias("client_id"),
    )


def normalize_width(text: F.Column, width: F.Column) -> F.Column:
    """Drop characters 3-4 of lines of a 170-wide file."""
    return F.when(
        width == WIDE_LINE_WIDTH,
        F.concat(F.substring(text, 1, 2), F.substring(text, 5, 1 << 30)),
    ).otherwise(text)


def partitioned_lines(landing: DataFrame) -> DataFrame:
    """Distinct usable lines, decoded and normalised, hash-partitioned by
    (file_id, chunk): file_id, chunk, chunks, line_no, client_id, line.

    One scan and one shuffle.  Non-empty rows are partitioned by file and
    chunk of ``CHUNK_LINES`` line numbers and copies are dropped inside that
    partitioning.  A file's width is its first non-empty line's, which lies
    in the file's first chunk: each chunk reports its first line's width, a
    tiny per-file window picks the file's and counts its ``chunks``, and the result is
    hash-joined back on (file_id, chunk), so the lines keep their partitioning unsorted.
    A file holding a large share of all lines is spread over many chunks and tasks.
    """
    # Decoded before the shuffle: later filters on parts of a line would each decode it again.
    rows = landing.where(F.octet_length("line") > 0).select(
        "file_id", "line_no", "client_id", F.decode(F.col("line"), "ISO-8859-1").alias("line"),
        F.coalesce(F.expr(f"line_no div {CHUNK_LINES}"), F.lit(0)).alias("chunk")
    ).repartition("file_id", "chunk")
    base = rows.dropDuplicates(["file_id", "chunk", "line_no"])
    # Copies of a line have one width, so the chunk summary needs no distinct (sorted)
    # lines.  It reads every column of ``rows`` (``span``, checked in the join below) so
    # that both branches plan the same exchange, which Spark then runs once.
    first = rows.groupBy("file_id", "chunk").agg(
        F.min_by(F.length("line"), "line_no").alias("first_width"),
        F.min("line_no").alias("first_line"),
        F.max(F.coalesce(F.length("client_id"), F.lit(0))).alias("span"))
    of_file = Window.partitionBy("file_id")
    widths = first.select(
        "file_id", "chunk", "span",
        F.min_by("first_width", "first_line").over(of_file).alias("width"),
        F.count("*").over(of_file).alias("chunks"),
    ).where(F.col("width").isin(LINE_WIDTH, WIDE_LINE_WIDTH))
    # A shuffled hash join on the lines' own partitioning: the lines are
    # neither moved nor sorted, and each task builds a table of only its own
    # (file, chunk) widths.
    joined = base.join(widths.hint("shuffle_hash"), ["file_id", "chunk"]).where(
        F.col("span") >= 0)
    return joined.select(
        "file_id", "chunk", "chunks", "line_no", "client_id",
        normalize_width(F.col("line"), F.col("width")).alias("line"),
    )


def unusable_files(landing: DataFrame) -> DataFrame:
    """Files that yield no lines, with the reason: columns file_id,
    client_id, width, reason."""
    return file_widths(landing).where(
        F.col("width").isNull() | ~F.col("width").isin(LINE_WIDTH, WIDE_LINE_WIDTH)
    ).select(
        "file_id", "client_id", "width",
        F.when(F.col("width").isNull(), F.lit("no non-empty line"))
        .otherwise(F.concat(F.lit("first line is "), F.col("width").cast("string"),
                            F.lit(" bytes, expected 168 or 170")))
        .alias("reason"),
    )


def decode_landing_lines(landing: DataFrame) -> DataFrame:
    """One row per distinct usable line: file_id, line_no, client_id, line."""
    return partitioned_lines(landing).drop("chunk", "chunks")


FINGERPRINT_SCHEMA = "file_id string, content_md5 string, line_count bigint, byte_count bigint"


def _md5_streamer():
    """The per-partition MD5 function, built as a closure so that it is
    shipped to the Python workers by value."""

    def md5_of_sorted_files(batches):
        """Stream MD5 over rows sorted by (file_id, line_no), one file at a time.

        Holds one hasher at a time, so memory stays bounded however large a
        file is; each file's state carries across Arrow batches of the
        partition.
        """
        import hashlib

        import numpy as np
        import pandas as pd

        columns = ["file_id", "content_md5", "line_count", "byte_count"]
        current, hasher, lines, nbytes = None, None, 0, 0
        for pdf in batches:
            out = []
            if pdf.empty:
                continue
            ids = pdf["file_id"].to_numpy()
            cuts = (np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist()
            starts = [0] + cuts + [len(ids)]
            for a, b in zip(starts[:-1], starts[1:]):
                fid = ids[a]
                if fid != current:
                    if current is not None:
                        out.append((current, hasher.hexdigest().upper(), lines, nbytes))
                    current, hasher, lines, nbytes = fid, hashlib.md5(), 0, 0
                chunk = pdf["line"].iloc[a:b]
                payload = b"\n".join(bytes(x) for x in chunk) + b"\n"
                hasher.update(payload)
                lines += b - a
                nbytes += len(payload)
            if out:
                yield pd.DataFrame(out, columns=columns)
        if current is not None:
            yield pd.DataFrame([(current, hasher.hexdigest().upper(), lines, nbytes)],
                               columns=columns)

    return md5_of_sorted_files


def fingerprint_landing_files(landing: DataFrame) -> DataFrame:
    """Upper-case MD5 of each file's content rebuilt from its lines.

    The content is every distinct line in ``line_no`` order, each followed by
    a newline byte (empty lines included).  Rows are hash-partitioned by file,
    copies dropped inside that partitioning and sorted, then hashed by a
    streaming MD5.  A digest is sequential by nature, so one file is hashed by
    one task; no file is ever held in memory whole.
    """
    rows = (
        landing.select("file_id", "line_no", "line")
        .repartition("file_id")
        .dropDuplicates(["file_id", "line_no"])
        .sortWithinPartitions("file_id", "line_no")
    )
    return rows.mapInPandas(_md5_streamer(), FINGERPRINT_SCHEMA).withColumn(
        "matches_id", F.col("content_md5") == F.col("file_id")
    )
