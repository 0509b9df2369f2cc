"""Repair of the operational lake's record table.

A run that stopped half-way, ran twice or read another version of a file leaves
missing, repeated or extra records.  The repair compares the stored records with
those of the landed lines and writes the rows of faulty files anew, each file as a
whole, in a table of repaired files.  Readers take a file's rows from there if it was
ever repaired and else from the record table, whose data the repair never touches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.plans.context import Landing
from clearfee.plans.lake import expected_records
from clearfee.session import ensure_checkpoint_dir, shared_folder
from clearfee.sources import snapshots

RECORD_COLUMNS = ("file_id", "type_record", "record", "client_id", "stored_at", "restored")


def current_records(land: Landing, repaired: str) -> DataFrame:
    """Every stored record as it stands, with ``restored``: whether a repair added it.

    ``repaired`` is the path of the repaired files' table, which need not exist yet.
    """
    original = land.table("stored_record").withColumn("restored", F.lit(False)).select(*RECORD_COLUMNS)
    files = snapshots.stored_files(land.spark, repaired)
    if files.isEmpty():
        return original
    return original.join(files, "file_id", "left_anti").unionByName(
        snapshots.read_file_snapshots(land.spark, repaired).select(*RECORD_COLUMNS))


def compared_records(land: Landing, stored: DataFrame) -> DataFrame:
    """Each expected or stored record once: whether it is ``due``, its stored ``copies``
    and the ``newest`` of them (of equally new ones, that of the smallest client)."""
    copy = F.struct("client_id", "stored_at", "restored")
    held = stored.select("file_id", "type_record", "record", copy.alias("copy"))
    due = expected_records(land).withColumn("copy", F.lit(None).cast(held.schema["copy"].dataType))
    age = -F.unix_micros(F.col("copy.stored_at").cast("timestamp"))
    return due.unionByName(held).groupBy("file_id", "type_record", "record").agg(
        F.bool_or(F.col("copy").isNull()).alias("due"), F.count("copy").alias("copies"),
        F.min_by("copy", F.when(F.col("copy").isNotNull(), F.struct(age, "copy.client_id"))).alias("newest"))


def repair_files(land: Landing, repaired: str) -> None:
    """Store the faulty files' records again, all of them in one commit.

    A file without any expected record (no longer landed, or unusable) is left alone,
    since nothing could replace its rows.  Added rows carry the smallest client of the
    file's landed lines and the time of the repair.
    """
    ensure_checkpoint_dir(land.spark)
    records = compared_records(land, current_records(land, repaired)).checkpoint()
    faulty = records.groupBy("file_id").agg(
        F.bool_or("due").alias("known"),
        F.bool_or(F.when(F.col("due"), F.col("copies") != 1).otherwise(True)).alias("faulty"),
    ).where("known AND faulty").select("file_id")
    if faulty.isEmpty():
        return
    landed = land.table("landing_line").join(faulty, "file_id", "left_semi").groupBy("file_id").agg(
        F.min("client_id").alias("landed_client"))
    stored_type = land.table("stored_record").schema["stored_at"].dataType
    now = F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).cast(stored_type)
    added = F.col("copies") == 0
    rows = records.where("due").join(landed, "file_id").select(
        "file_id", "type_record", "record",
        F.when(added, F.col("landed_client")).otherwise(F.col("newest.client_id")).alias("client_id"),
        F.when(added, now).otherwise(F.col("newest.stored_at")).alias("stored_at"),
        F.when(added, True).otherwise(F.col("newest.restored")).alias("restored"))
    snapshots.write_file_snapshot(rows, repaired, (), faulty)


def repair_stored_files(spark: SparkSession, root: str, repaired: str | None = None) -> DataFrame:
    """Repair the stored records and return all of them as they stand afterwards.

    Missing records are added (``restored``), extra and repeated ones go; complete files
    and files without landed lines keep their rows.  A second repair changes nothing.
    ``repaired`` is the repaired files' table; by default each call begins a new one in
    the session's shared folder, which leaves earlier repairs aside.
    """
    land = Landing(spark, root)
    repaired = repaired or shared_folder(spark, f"repaired_records/{uuid.uuid4().hex}")
    repair_files(land, repaired)
    return current_records(land, repaired)
