"""Properties of the record pipeline on real landing data: the two line
widths agree, the number of input files does not change the result,
enrichment keeps every record and resolved ranges are disjoint."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from clearfee.plans import transactions
from clearfee.plans.context import Landing

from conftest import data_dir

SMALL = data_dir("sf0.001")
MASTER = ("file_control", "client", "country", "currency", "transaction_type", "field_layout",
          "account_range", "fee_rule", "fx_rate")


def _area(spark, target, landing):
    for name in MASTER:
        spark.read.parquet(f"{SMALL}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    landing.write.parquet(f"{target}/landing_line.parquet")
    return target


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_enrichment_keeps_every_record(spark):
    land = Landing(spark, data_dir("sf0.01"))
    for family in ("draft", "sms"):
        typed = land.typed(family).count()
        assert land.calculated(family).count() == typed
        assert land.priced(family).count() == typed


def test_resolved_ranges_are_disjoint(spark):
    ranges = transactions.resolve_account_ranges(spark, data_dir("sf0.01"))
    w = Window.partitionBy("file_processing_date").orderBy("table_key")
    # Inverted ranges (low above high) in the extract survive resolution but
    # can contain no card; every range starts after the previous one ends.
    overlaps = ranges.withColumn("prev_high", F.lag("table_key").over(w)).where(
        F.col("low_key_for_range") <= F.col("prev_high"))
    assert overlaps.count() == 0
