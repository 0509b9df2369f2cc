"""Per-file registration context: direction, brand and processing date.

``file_control`` may register a file more than once.  A file's context is the
registration with the earliest ``process_start_ts``.  Jobs attach the
context with a join on ``file_id``; the context is one row per registered
file, so it is broadcast when the control table's row count (an upper bound)
is small enough, and shuffled with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearfee.sources.tables import broadcast_if_bounded

CONTEXT_COLUMNS = ("client_id", "brand_id", "file_type", "file_processing_date", "control_status",
                   "landing_file_name", "process_start_ts")

# Registrations of a file are ordered by these columns; the first one wins.
REGISTRATION_ORDER = ("process_start_ts", "file_processing_date", "control_status",
                      "landing_file_name", "client_id")


def file_registry(file_control: DataFrame) -> DataFrame:
    """One row per file_id with the first registration's client and context."""
    pick = F.min_by(
        F.struct(*[F.col(c) for c in CONTEXT_COLUMNS]),
        F.struct(*[F.col(c) for c in REGISTRATION_ORDER]),
    )
    return file_control.groupBy("file_id").agg(pick.alias("ctx")).select(
        "file_id", *[F.col(f"ctx.{c}").alias(c) for c in CONTEXT_COLUMNS]
    )


def attach_file_context(df: DataFrame, file_control: DataFrame, control_rows: int,
                        columns: tuple[str, ...] = ("file_type", "file_processing_date")) -> DataFrame:
    """Left-join the file context columns onto rows keyed by file."""
    ctx = file_registry(file_control).select("file_id", *columns)
    return df.join(broadcast_if_bounded(ctx, control_rows), "file_id", "left")
