"""Effective-dated account ranges and the card range lookup.

For each file processing date the active, de-duplicated and disjoint set of
ranges applies.  That set changes on few dates, so it is not worked out date by
date: every range gets the periods in which it applies, one row each, and
transactions look up the range that contains both their nine-digit card key and
their file's date.  Spark has no range join, so ranges are exploded over fixed key
buckets (``key div RANGE_BUCKET``) and joined on the bucket, with the key and the
date as residual conditions: a hash join instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearfee.sources.tables import broadcast_if_bounded

# Width of a key bucket.  Keys have nine digits and the ranges of one date are
# disjoint, so explosion adds at most 10**9 / RANGE_BUCKET rows per date.
RANGE_BUCKET = 100_000

# Last day of a period without an end.
OPEN_END = "DATE '9999-12-31'"

RANGE_ATTRIBUTES = ("account_funding_source", "ardef_country", "ardef_region", "b2b_program_id",
                    "country", "fast_funds", "nnss_indicator", "product_id", "product_subtype",
                    "region", "technology_indicator", "travel_indicator")


def active_periods(ranges: DataFrame) -> DataFrame:
    """Ranges that are not deleted, with the days ``since`` and ``until`` on which
    they are active."""
    live = ranges.where((F.col("delete_indicator") == " ") & F.col("effective_date").isNotNull())
    return live.withColumns({
        "since": F.col("effective_date"), "until": F.coalesce("valid_until", F.expr(OPEN_END)),
    }).where("since <= until")


def _pieces(cuts: Column) -> Column:
    """Periods from each of the sorted days ``cuts`` to the day before the next."""
    return F.transform(cuts, lambda day, at: F.struct(
        day.alias("since"),
        F.coalesce(F.date_sub(F.get(cuts, at + 1), 1), F.expr(OPEN_END)).alias("until")))


def first_per_day(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """On every day, the first of the rows that are active then, per ``key``.

    Periods are cut where some row of the key begins or ends; between two cuts the
    same row is first on all days.
    """
    # The day after an open end does not exist and is no cut.
    after = F.when(F.col("until") < F.expr(OPEN_END), F.date_add("until", 1))
    edges = F.flatten(F.collect_set(F.array("since", after)).over(Window.partitionBy(key)))
    pieces = rows.withColumn("cuts", F.array_sort(F.array_distinct(F.array_compact(edges)))).withColumn(
        "piece", F.explode(F.filter(_pieces(F.col("cuts")), lambda p: p["since"].between(
            F.col("since"), F.col("until"))))).withColumns({
        "since": F.col("piece.since"), "until": F.col("piece.until")}).drop("cuts", "piece")
    first = F.row_number().over(Window.partitionBy(key, "since").orderBy(*order))
    return pieces.withColumn("place", first).where("place = 1").drop("place")


def drop_overlaps(rows: DataFrame) -> DataFrame:
    """Take from each range the days on which it overlaps an earlier one.

    On a day, a range goes if the active range before it, in high-key order, ends at
    or above its low key: in other words, if any active high key lies from its low
    key to below its own.  That also holds for earlier ranges that go themselves.
    """
    ends = rows.select(F.col("table_key").alias("end_key"), F.col("since").alias("end_since"),
                       F.col("until").alias("end_until"), F.expr(f"table_key div {RANGE_BUCKET}").alias("bucket"))
    hidden = bucketed_ranges(rows.select("table_key", "low_key_for_range", "since", "until")).join(ends, "bucket").where(
        (F.col("end_key") >= F.col("low_key_for_range")) & (F.col("end_key") < F.col("table_key"))
        & (F.col("end_since") <= F.col("until")) & (F.col("end_until") >= F.col("since"))
    ).groupBy("table_key", "since").agg(F.collect_set(F.struct("end_since", "end_until")).alias("hidden"))
    after = F.transform("hidden", lambda h: F.when(h["end_until"] < F.expr(OPEN_END), F.date_add(h["end_until"], 1)))
    cuts = F.array_sort(F.array_distinct(F.array_compact(F.concat(
        F.array("since"), F.col("hidden.end_since"), after))))
    left = F.filter(_pieces(F.col("cuts")), lambda p: p["since"].between(F.col("since"), F.col("until")) & ~F.exists(
        "hidden", lambda h: p["since"].between(h["end_since"], h["end_until"])))
    whole = F.array(F.struct("since", "until"))
    pieces = rows.join(hidden, ["table_key", "since"], "left").withColumn("cuts", cuts).withColumn(
        "piece", F.explode(F.when(F.col("hidden").isNull(), whole).otherwise(left)))
    return pieces.withColumns({
        "since": F.col("piece.since"), "until": F.least("piece.until", "until"),
    }).drop("hidden", "cuts", "piece")


def range_periods(ranges: DataFrame) -> DataFrame:
    """Every range with the periods (``since``, ``until``) in which it applies; on any one
    day these ranges are disjoint.

    Per high key the latest effective date wins, then the lowest low key; per
    low key the lowest high key wins; then, in high-key order, a range whose
    low key is not above the previous row's high key is dropped.
    """
    active = active_periods(ranges)
    by_high = first_per_day(active, "table_key", [
        F.col("effective_date").desc(), F.col("low_key_for_range").asc(),
        F.col("valid_until").desc_nulls_first(),
        *[F.col(a).asc_nulls_first() for a in RANGE_ATTRIBUTES if a in active.columns]])
    return drop_overlaps(first_per_day(by_high, "low_key_for_range", [F.col("table_key")]))


def ranges_on_dates(periods: DataFrame, dates: DataFrame, date_bound: int) -> DataFrame:
    """The ranges that apply on each date.

    ``dates`` has one column ``file_processing_date``; its row count is at most
    ``date_bound``, which decides whether it is broadcast to the ranges.
    """
    date = F.col("file_processing_date")
    return periods.join(broadcast_if_bounded(dates, date_bound), date.between(
        F.col("since"), F.col("until"))).drop("since", "until")


def resolve_account_ranges(ranges: DataFrame, dates: DataFrame, date_bound: int) -> DataFrame:
    """Disjoint active ranges per date."""
    return ranges_on_dates(range_periods(ranges), dates, date_bound)


def bucketed_ranges(resolved: DataFrame) -> DataFrame:
    """Resolved ranges exploded over the key buckets they cover."""
    return resolved.withColumn(
        "bucket",
        F.explode(F.sequence(F.expr(f"low_key_for_range div {RANGE_BUCKET}"),
                             F.expr(f"table_key div {RANGE_BUCKET}"))),
    )


def join_account_range(tx: DataFrame, periods: DataFrame, bucket_bound: int,
                       attributes: tuple[str, ...] = RANGE_ATTRIBUTES) -> DataFrame:
    """Left range join of transactions (``card_key``, ``file_processing_date``)
    to range periods; unmatched rows get null attributes.

    The bucketed range side is broadcast when ``bucket_bound`` (an upper bound
    of its rows) fits; otherwise both sides are shuffled on the bucket and
    adaptive execution splits a bucket that holds a large share of cards.
    """
    side = bucketed_ranges(periods).select(
        "since", "until", "bucket", "low_key_for_range", "table_key", *attributes)
    side = broadcast_if_bounded(side, bucket_bound)
    keyed = tx.withColumn("card_bucket", F.expr(f"card_key div {RANGE_BUCKET}"))
    cond = ((F.col("card_bucket") == F.col("bucket"))
            & F.col("card_key").between(F.col("low_key_for_range"), F.col("table_key"))
            & F.col("file_processing_date").between(F.col("since"), F.col("until")))
    return keyed.join(side, cond, "left").drop("since", "until", "bucket", "card_bucket")
