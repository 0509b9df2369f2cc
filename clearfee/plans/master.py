"""Master-data jobs: loads of the range, rate, rule and type tables, their
checks, the client BIN table, the key audit and snapshot edits.

The range load and the edits write a new snapshot of their table and return it.  Rates,
rules and types are returned as they would be stored; ``append_exchange_rates``,
``replace_fee_rules`` and ``replace_transaction_types`` of ``sources.masterdata`` store
them, the last two only after their checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearfee.plans.context import Landing
from clearfee.session import shared_folder
from clearfee.sources import masterdata as MD
from clearfee.sources import snapshots

# Master tables the snapshot edits may change.
EDITABLE_TABLES = ("client", "country", "currency", "account_range", "fee_rule", "fx_rate",
                   "file_control")

# Default edits of the registered edit jobs: registrations of files that
# failed are set back for another processing run, and account-range rows
# flagged deleted are purged from the range table.
RETRY_UPDATE = ("file_control", {"control_status": "REGISTERED", "process_finish_ts": None},
                {"control_status": "FAILED"})
PURGE_DELETE = ("account_range", {"delete_indicator": "D"})


def new_snapshot(rows: DataFrame, table: str, target: str | None) -> DataFrame:
    """Store ``rows`` as the current snapshot of a master table and read them back.

    ``target`` is the snapshot table's folder, by default ``master/<table>`` in the
    session's shared folder.  Earlier snapshots stay readable.
    """
    spark = rows.sparkSession
    path = target or shared_folder(spark, f"master/{table}")
    stored = f"{path.rstrip('/')}/{snapshots.SNAPSHOT_COLUMN}={snapshots.write_snapshot(rows, path)}"
    return spark.read.schema(rows.schema).parquet(stored)


def load_account_ranges(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the range table by the extract with null tokens as nulls and typed dates."""
    ranges = MD.load_account_ranges(Landing(spark, root).table("account_range"))
    return new_snapshot(ranges, "account_range", target)


def range_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions, deletions, low keys, effective span and open ends per key."""
    return MD.range_version_history(Landing(spark, root).account_ranges)


def load_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates with brand and currencies normalised and numeric codes padded."""
    return MD.load_exchange_rates(Landing(spark, root).table("fx_rate"))


def load_fee_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule sheet with lower-case names and blank string nulls."""
    return MD.load_fee_rules(Landing(spark, root).table("fee_rule"))


def validate_fee_rules(spark: SparkSession, root: str) -> DataFrame:
    """Required rule fields with null values and how many rows hold them."""
    return MD.validate_fee_rules(Landing(spark, root).table("fee_rule"))


def load_transaction_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct business types per transaction class."""
    return MD.transaction_class_counts(Landing(spark, root).table("transaction_type"))


def transaction_type_problems(spark: SparkSession, root: str) -> DataFrame:
    """Business type ids 0-255 missing from or repeated in the type table."""
    return MD.transaction_type_problems(Landing(spark, root).table("transaction_type"))


def client_bin_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per client, BIN list and normalised BIN."""
    return MD.client_bin_table(Landing(spark, root).table("client"))


def master_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logical-key values occurring more than once in the master tables."""
    land = Landing(spark, root)
    names = ("client", "country", "currency", "transaction_type", "file_control", "fee_rule",
             "fx_rate")
    return MD.master_key_audit({n: land.table(n) for n in names})


def update_master_rows(spark: SparkSession, root: str,
                       edit: tuple[str, dict, dict] = RETRY_UPDATE, target: str | None = None) -> DataFrame:
    """New snapshot of a master table with constants set on matching rows
    (by default: failed file registrations set back to ``REGISTERED``)."""
    table, values, where = edit
    if table not in EDITABLE_TABLES:
        raise ValueError(f"{table} is not an editable master table")
    return new_snapshot(MD.update_rows(Landing(spark, root).table(table), values, where), table, target)


def delete_master_rows(spark: SparkSession, root: str,
                       edit: tuple[str, dict] = PURGE_DELETE, target: str | None = None) -> DataFrame:
    """New snapshot of a master table without the matching rows (by default:
    account ranges flagged deleted)."""
    table, where = edit
    if table not in EDITABLE_TABLES:
        raise ValueError(f"{table} is not an editable master table")
    return new_snapshot(MD.delete_rows(Landing(spark, root).table(table), where), table, target)
