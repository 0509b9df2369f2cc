"""Re-pricing after exchange rates arrived late.

Files are priced with the rates at hand on their day.  When rates of that day arrive
afterwards, only transactions in a currency that gained a rate can change.  They are
matched and priced again from their stored columns, so no landed line is read, and only
the files that hold one are replaced in the operational lake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearfee.operators.fees import FEE_COLUMNS, FEE_DECIMAL
from clearfee.plans.context import Landing
from clearfee.plans.lake import FAMILY_TABLES, TRANSACTION_PARTITIONS, read_stage, write_partitioned
from clearfee.session import ensure_checkpoint_dir
from clearfee.sources import masterdata as MD
from clearfee.sources.tables import broadcast_if_bounded, col

# A processing date and a source currency, as the stored transactions name them.
DAY_AND_CURRENCY = ["file_processing_date", "source_currency_code_alphabetic"]


def gained_rates(late: DataFrame) -> DataFrame:
    """The days and source currencies for which ``late`` (raw rate rows) brings a rate."""
    return MD.scheme_rates(MD.load_exchange_rates(late)).select(
        F.col("rate_date").alias(DAY_AND_CURRENCY[0]), F.col("currency_from").alias(DAY_AND_CURRENCY[1])).distinct()


def reprice_family(land: Landing, family: str, gained: DataFrame, path: str) -> None:
    """Replace the files of a stored family that hold a transaction in ``gained``; their
    other transactions keep their fees."""
    stored = read_stage(land.spark, path)
    files = stored.join(gained, DAY_AND_CURRENCY, "left_semi").select("file_id").distinct().checkpoint()
    if files.isEmpty():
        return
    marked = stored.join(files, "file_id", "left_semi").join(
        gained.withColumn("gained", F.lit(True)), DAY_AND_CURRENCY, "left")
    kept = marked.where("gained IS NULL").drop("gained")
    again = land.match(marked.where("gained").drop("gained", *FEE_COLUMNS), family)
    priced = land.price(again).select(*[col(c) for c in kept.columns])
    write_partitioned(kept.unionByName(priced), path, TRANSACTION_PARTITIONS, files)


def fee_totals(stored: DataFrame, gained: DataFrame) -> DataFrame:
    """Records and fees per file and source currency of the stored rows in ``gained``."""
    return stored.join(gained, DAY_AND_CURRENCY, "left_semi").groupBy("file_id", *DAY_AND_CURRENCY).agg(
        F.min("client_id").alias("client_id"), F.count("*").alias("records"),
        F.sum("interchange_fee_amount").alias("fee"))


def reprice_late_rates(land: Landing, late: DataFrame, target: str) -> DataFrame:
    """Re-price what the ``late`` rate rows affect in the lake at ``target``.

    ``land`` holds all rates, the late ones included.  Returns the change per file and
    currency with an affected transaction: file_id, currency_alphabetic, client_id,
    file_processing_date, affected_records, fee_before and fee_after.  A repeated run
    stores the same fees again.
    """
    ensure_checkpoint_dir(land.spark)
    gained = broadcast_if_bounded(gained_rates(late), land.rate_rows)
    sides = []
    for family, table in FAMILY_TABLES.items():
        path = f"{target.rstrip('/')}/{table}"
        # Kept before the write: in one plan, Spark takes two readings of a path for the same.
        before = fee_totals(read_stage(land.spark, path), gained).checkpoint()
        reprice_family(land, family, gained, path)
        after = fee_totals(read_stage(land.spark, path), gained)
        sides += [before.withColumn("repriced", F.lit(False)), after.withColumn("repriced", F.lit(True))]
    repriced = F.col("repriced")
    return reduce(DataFrame.unionAll, sides).groupBy(
        "file_id", F.col(DAY_AND_CURRENCY[1]).alias("currency_alphabetic")).agg(
        F.min("client_id").alias("client_id"), F.min("file_processing_date").alias("file_processing_date"),
        F.sum(F.when(repriced, F.col("records")).otherwise(0)).alias("affected_records"),
        F.sum(F.when(~repriced, F.col("fee"))).cast(FEE_DECIMAL).alias("fee_before"),
        F.sum(F.when(repriced, F.col("fee"))).cast(FEE_DECIMAL).alias("fee_after"))
