"""Jobs that write tables: registrations, file status, the operational lake,
settlement report tables and checked master-data loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clearfee.plans.context import Landing
from clearfee.sources import masterdata as MD

from conftest import data_dir

SMALL = data_dir("sf0.001")


def _copy(spark, name, target, where=None):
    df = spark.read.parquet(f"{SMALL}/{name}.parquet")
    if where is not None:
        df = df.where(where)
    df.write.mode("overwrite").parquet(target)
    return target


def test_type_table_with_a_missing_id_is_refused(spark, scratch):
    types = spark.read.parquet(f"{SMALL}/transaction_type.parquet")
    with pytest.raises(MD.LoadRefused):
        MD.replace_transaction_types(
            types.where(F.col("business_transaction_type_id") != "7"), f"{scratch}/types")
    counts = {r[0]: r[1] for r in MD.replace_transaction_types(types, f"{scratch}/types").collect()}
    assert counts == {"PUR": 14, "CRD": 3, "CSH": 10, "UNK": 229}


def test_append_rows_fills_missing_columns_with_null(spark):
    control = spark.read.parquet(f"{SMALL}/file_control.parquet")
    # A registration made up for the test.
    new = spark.createDataFrame([("F" * 32, "CL0001")], "file_id string, client_id string")
    out = MD.append_rows(control, new)
    assert out.count() == control.count() + 1
    assert out.where(F.col("file_id") == "F" * 32).first()["brand_id"] is None


def test_a_replaced_layout_is_used_by_the_next_job(spark, scratch):
    rows = [("draft", "0", "amount", 1, 5), ("draft", "0", "code", 6, 2)]
    source = Landing(spark, data_dir("sf0.001")).table("field_layout")
    columns = ["type_record", "tcsn", "column_name", "position", "length"]
    for count in (1, 2):
        layout = spark.createDataFrame(rows[:count], source.select(columns).schema)
        layout.withColumns({c: F.lit(None).cast(t) for c, t in source.dtypes if c not in columns}).withColumn(
            "column_type", F.lit("str")).write.mode("overwrite").parquet(f"{scratch}/field_layout.parquet")
        assert len(Landing(spark, scratch).layout("draft")) == count
