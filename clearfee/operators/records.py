"""Record assembly: family filters, record numbering and the line pivot.

A clearing file is a sequence of lines.  Each record family (drafts, single
messages, settlement reports) picks its lines, then a record starts at the
family's first line of a file and wherever a line's numeric key is not greater
than the key of the previous family line.  Records number from 0 per file.

Numbering is a running count per file in ``line_no`` order.  To keep one very
large file from landing in a single task, lines are cut into chunks of
consecutive line numbers: each chunk is numbered locally with a window, a
one-row-per-chunk summary carries the boundary state across chunks, and a
small join adds each chunk's offset.  Work per task is bounded by the chunk
size, whatever the size of the file.  The lines arrive already partitioned by
(file, chunk), so every family is numbered without another shuffle of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearfee.sources.landing import CHUNK_LINES

# Transaction codes and line sequence numbers of BASE II drafts.
DRAFT_CODES = ("05", "06", "07", "25", "26", "27")
DRAFT_KEYS = ("0", "1", "2", "3", "4", "5", "6", "7")

# Single-message lines: code 33, sequence 0, raw-data marker and version, and
# the record types kept as columns.  Other record types only split records.
SMS_CODE = "33"
SMS_MARKER = "SMSRAWDATA"
SMS_VERSION = "V22"
SMS_KEYS = ("22200", "22210", "22220", "22225", "22226", "22230", "22250",
            "22260", "22261", "22280", "22281", "22282")

# Settlement (VSS) lines and the report types a record may carry.
SETTLEMENT_CODE = "46"
SETTLEMENT_KEYS = ("0", "1")
SETTLEMENT_TYPES = ("110", "120", "130", "140")



def tc(line):
    return F.substring(line, 1, 2)


def tcsn(line):
    return F.substring(line, 4, 1)


def is_draft_line(line):
    return tc(line).isin(*DRAFT_CODES) & tcsn(line).isin(*DRAFT_KEYS)


def is_sms_line(line):
    return ((tc(line) == SMS_CODE) & (tcsn(line) == "0")
            & (F.substring(line, 17, 10) == SMS_MARKER)
            & (F.substring(line, 35, 3) == SMS_VERSION))


def is_settlement_line(line):
    return (tc(line) == SETTLEMENT_CODE) & tcsn(line).isin(*SETTLEMENT_KEYS)


def line_class(line):
    """Family a normalised line belongs to: draft, sms, vss, blank or other."""
    return (
        F.when(is_draft_line(line), "draft")
        .when(is_sms_line(line), "sms")
        .when(is_settlement_line(line), "vss")
        .when(F.btrim(line, F.lit(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0")) == "", "blank")
        .otherwise("other")
    )


def draft_lines(lines: DataFrame) -> DataFrame:
    """Draft lines with their integer key (the sequence number)."""
    return lines.where(is_draft_line(F.col("line"))).withColumn(
        "key", tcsn(F.col("line")).cast("int"))


def settlement_lines(lines: DataFrame) -> DataFrame:
    """Settlement lines with their integer key (the sequence number)."""
    return lines.where(is_settlement_line(F.col("line"))).withColumn(
        "key", tcsn(F.col("line")).cast("int"))


def sms_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Single-message lines keyed by record type, and the lines whose record
    type is not five digits (the rejects)."""
    fam = lines.where(is_sms_line(F.col("line"))).withColumn(
        "key_text", F.substring("line", 36, 5))
    good = fam.where(F.col("key_text").rlike("^[0-9]{5}$"))
    bad = fam.where(~F.col("key_text").rlike("^[0-9]{5}$"))
    kept = good.withColumn("key", F.col("key_text").cast("int")).drop("key_text")
    rejects = bad.select(
        "file_id", "line_no", "client_id", "line",
        F.col("key_text").alias("record_type"),
        F.lit("record type is not five digits").alias("reason"),
    )
    return kept, rejects


def number_records(family_lines: DataFrame) -> DataFrame:
    """Add ``record`` to family lines (file_id, line_no, client_id, line, key).

    Copies of a line are dropped inside the same exchange that groups lines
    by (file, chunk), so the step costs one shuffle of the family's lines.
    """
    chunked = (
        family_lines.withColumn(
            "chunk", F.coalesce(F.expr(f"line_no div {CHUNK_LINES}"), F.lit(0)))
        .repartition("file_id", "chunk")
        .dropDuplicates(["file_id", "chunk", "line_no"])
    )
    return number_partitioned(chunked)


def number_partitioned(chunked: DataFrame) -> DataFrame:
    """Add ``record`` to distinct family lines that carry their ``chunk`` and
    are already hash-partitioned by (file_id, chunk); no line is shuffled
    again.  Columns: file_id, line_no, client_id, line, key, record.

    Where lines also carry the number of their file's ``chunks``, only files of several
    chunks are summarised: a file within one chunk has no earlier records to add."""
    w = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    local = chunked.withColumn("prev_key", F.lag("key").over(w)).withColumn(
        "starts", F.when(F.col("key") <= F.col("prev_key"), 1).otherwise(0)
    ).withColumn(
        "local_starts",
        F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # The summary reads every column of the chunked lines (``span``, used in
    # the join condition below) so that its input plan equals the main
    # branch's and Spark reads the lines and shuffles them once for both.
    spread = local.where("chunks > 1") if "chunks" in chunked.columns else local
    summary = spread.groupBy("file_id", "chunk").agg(
        F.min_by("key", "line_no").alias("first_key"),
        F.max_by("key", "line_no").alias("last_key"),
        F.sum("starts").alias("chunk_starts"),
        F.max(F.coalesce(F.length("line"), F.lit(0))
              + F.coalesce(F.length("client_id"), F.lit(0))).alias("span"),
    )
    ws = Window.partitionBy("file_id").orderBy("chunk")
    summary = summary.withColumn("prev_last", F.lag("last_key").over(ws)).withColumn(
        "first_starts",
        F.when(F.col("prev_last").isNull() | (F.col("first_key") <= F.col("prev_last")), 1)
        .otherwise(0),
    ).withColumn(
        "offset",
        F.coalesce(
            F.sum(F.col("first_starts") + F.col("chunk_starts")).over(
                ws.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(F.col("file_id").alias("s_file_id"), F.col("chunk").alias("s_chunk"),
             "first_starts", "offset", "span")
    on = ((F.col("file_id") == F.col("s_file_id")) & (F.col("chunk") == F.col("s_chunk"))
          & (F.col("span") >= 0))
    earlier = F.coalesce(F.col("offset") + F.col("first_starts"), F.lit(1))
    return local.join(summary, on, "left").select(
        "file_id", "line_no", "client_id", "line", "key",
        (earlier + F.col("local_starts") - 1).cast("long").alias("record"),
    )


def pivot_records(numbered: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per (file, record) with ``seg_<key>`` = that line or ''."""
    segs = [
        F.coalesce(F.max(F.when(F.col("key") == int(k), F.col("line"))), F.lit("")).alias(f"seg_{k}")
        for k in keys
    ]
    return numbered.groupBy("file_id", "record").agg(
        F.min("client_id").alias("client_id"), *segs
    ).select("client_id", "file_id", "record", *[f"seg_{k}" for k in keys])


def assemble_draft_records(lines: DataFrame) -> DataFrame:
    """Draft records: client_id, file_id, record, seg_0 .. seg_7.

    ``lines`` are distinct normalised lines partitioned by (file_id, chunk),
    as ``sources.landing.partitioned_lines`` gives them.
    """
    return pivot_records(number_partitioned(draft_lines(lines)), DRAFT_KEYS)


def assemble_sms_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Message records (client_id, file_id, record, seg_<type> ...) and the
    rejected lines whose record type is not numeric."""
    kept, rejects = sms_lines(lines)
    return pivot_records(number_partitioned(kept), SMS_KEYS), rejects


def settlement_type(seg_0):
    """Report type of a settlement record: characters 61-63 of its key-0 line
    when characters 64-65 are blank and the type is a known one, else null."""
    t = F.substring(seg_0, 61, 3)
    return F.when((F.substring(seg_0, 64, 2) == "  ") & t.isin(*SETTLEMENT_TYPES), t)


def assemble_settlement_records(lines: DataFrame) -> DataFrame:
    """Settlement records of a known report type: client_id, file_id, record,
    vss_type, seg_0, seg_1 (records are numbered before routing)."""
    records = pivot_records(number_partitioned(settlement_lines(lines)), SETTLEMENT_KEYS)
    return records.withColumn("vss_type", settlement_type(F.col("seg_0"))).where(
        F.col("vss_type").isNotNull()
    ).select("client_id", "file_id", "record", "vss_type", "seg_0", "seg_1")


def count_family_records(numbered: DataFrame, name: str) -> DataFrame:
    """Records per file of a numbered family: file_id, <name>."""
    return numbered.groupBy("file_id").agg((F.max("record") + 1).cast("long").alias(name))
