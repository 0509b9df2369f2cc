"""Access to the input tables of a landing area.

A landing area is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Jobs take the folder as an argument and read only
the columns they use, so Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing and master tables a landing area holds.
LANDING_TABLES = ("landing_line", "file_control")
MASTER_TABLES = (
    "client", "country", "currency", "transaction_type", "field_layout",
    "account_range", "fee_rule", "fx_rate",
)

# Master tables whose size does not grow with the landed volume; they may be
# broadcast once their row count is checked against BROADCAST_ROW_LIMIT.
FIXED_SIZE_TABLES = ("client", "country", "currency", "transaction_type",
                     "field_layout", "fee_rule", "fx_rate")

# Largest row count a side table may have to be broadcast to every executor
# (rows of these side tables are narrow, well under 200 bytes).
BROADCAST_ROW_LIMIT = 1_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a landing area."""
    return spark.read.parquet(table_path(root, name))


def col(name: str):
    """Column reference that tolerates dots and quotes in layout names."""
    return F.col("`" + name.replace("`", "``") + "`")


def broadcast_if_bounded(side: DataFrame, bound_rows: int,
                         limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast when its proven row bound fits the limit.

    ``bound_rows`` must be an upper bound of ``side``'s row count derived from
    a base table (for example the row count of ``file_control`` bounds the
    number of registered files).  Beyond the limit the side is left to the
    planner, which shuffles both sides and splits skewed partitions.
    """
    if bound_rows <= limit:
        return F.broadcast(side)
    return side


def row_bound(df: DataFrame) -> int:
    """Row count of a base table; Parquet answers it from file footers."""
    return df.count()
