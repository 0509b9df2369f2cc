"""Record numbering, account-range resolution and the range join on small
hand-built inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clearfee.operators import records as REC
from clearfee.sources import landing as LANDING
from clearfee.operators import ranges as RANGES

D = dt.date(2025, 11, 18)


def test_records_start_where_the_key_does_not_increase(spark):
    keys = [0, 1, 5, 0, 0, 7, 1]
    rows = [("F1", i, "C1", f"line{i}", k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "file_id string, line_no long, client_id string, "
                                     "line string, key int")
    got = [r["record"] for r in REC.number_records(df).orderBy("line_no").collect()]
    assert got == [0, 0, 0, 1, 2, 2, 3]


def test_record_numbering_carries_across_chunks(spark, monkeypatch):
    # Chunks of 3 lines force the cross-chunk offsets to be used; copies of a
    # line count once.
    monkeypatch.setattr(REC, "CHUNK_LINES", 3)
    keys = [0, 1, 2, 3, 0, 1, 1, 2, 0, 0, 4]
    rows = [("F1", i, "C1", "x", k) for i, k in enumerate(keys)]
    rows += [("F1", 4, "C1", "x", 0)]
    rows += [("F2", i, "C2", "y", k) for i, k in enumerate([3, 2, 1])]
    df = spark.createDataFrame(rows, "file_id string, line_no long, client_id string, "
                                     "line string, key int")
    out = REC.number_records(df).orderBy("file_id", "line_no").collect()
    assert [r["record"] for r in out if r["file_id"] == "F1"] == [0, 0, 0, 0, 1, 1, 2, 2, 3, 4, 4]
    assert [r["record"] for r in out if r["file_id"] == "F2"] == [0, 1, 2]


def _ranges(spark, rows):
    return spark.createDataFrame(
        [(lo, hi, eff, None, " ", "AA", "AA", "1", "C", "P1") for lo, hi, eff in rows],
        "low_key_for_range long, table_key long, effective_date date, valid_until date, "
        "delete_indicator string, ardef_country string, country string, region string, "
        "account_funding_source string, product_id string")


def _resolve(spark, rows):
    dates = spark.createDataFrame([(D,)], "file_processing_date date")
    out = RANGES.resolve_account_ranges(_ranges(spark, rows), dates, 1)
    return sorted((r["low_key_for_range"], r["table_key"]) for r in out.collect())


def test_latest_version_of_a_high_key_wins(spark):
    jan, jun = dt.date(2025, 1, 1), dt.date(2025, 6, 1)
    assert _resolve(spark, [(100, 199, jan), (120, 199, jun)]) == [(120, 199)]


def test_lowest_high_key_of_a_low_key_wins(spark):
    jan, jun = dt.date(2025, 1, 1), dt.date(2025, 6, 1)
    assert _resolve(spark, [(100, 149, jan), (100, 199, jun)]) == [(100, 149)]


def test_overlapping_ranges_are_dropped_even_after_a_dropped_row(spark):
    jan = dt.date(2025, 1, 1)
    rows = [(100, 199, jan), (150, 299, jan), (250, 399, jan), (400, 499, jan)]
    assert _resolve(spark, rows) == [(100, 199), (400, 499)]


def test_overlap_check_crosses_key_buckets(spark, monkeypatch):
    monkeypatch.setattr(RANGES, "RANGE_BUCKET", 100)
    jan = dt.date(2025, 1, 1)
    rows = [(100, 250, jan), (240, 320, jan), (330, 340, jan)]
    assert _resolve(spark, rows) == [(100, 250), (330, 340)]


def test_periods_give_the_ranges_of_every_day(spark):
    """Random versions of few keys, against the rules applied to one day after the other."""
    rng, start = random.Random(5), dt.date(2025, 1, 1)
    rows = []
    for _ in range(60):
        low = rng.randrange(100, 140)
        since = start + dt.timedelta(rng.randrange(20))
        until = rng.choice([None, since + dt.timedelta(rng.randrange(-1, 15))])
        rows.append((low, low + rng.randrange(-1, 9), since, until))
    schema = "low_key_for_range long, table_key long, effective_date date, valid_until date"
    ranges = spark.createDataFrame(rows, schema).withColumn("delete_indicator", F.lit(" "))
    days = [start + dt.timedelta(i) for i in range(40)]
    dates = spark.createDataFrame([(d,) for d in days], "file_processing_date date")
    found = {(r["file_processing_date"], r["low_key_for_range"], r["table_key"], r["effective_date"])
             for r in RANGES.resolve_account_ranges(ranges, dates, 40).collect()}
    expected = set()
    for day in days:
        active = [r for r in rows if r[2] <= day and (r[3] is None or r[3] >= day)]
        by_high = {}
        for r in sorted(active, key=lambda r: (-r[2].toordinal(), r[0])):
            by_high.setdefault(r[1], r)
        by_low = {}
        for r in sorted(by_high.values(), key=lambda r: r[1]):
            by_low.setdefault(r[0], r)
        previous = None
        for low, high, since, _ in sorted(by_low.values(), key=lambda r: r[1]):
            if previous is None or low > previous:
                expected.add((day, low, high, since))
            previous = high
    assert found == expected


def test_range_join_keeps_every_card_and_matches_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(RANGES, "RANGE_BUCKET", 10)
    periods = _ranges(spark, [(100, 199, dt.date(2025, 1, 1))]).withColumns(
        {"since": F.lit(D), "until": F.lit(D)})
    tx = spark.createDataFrame([(1, 95, D), (2, 100, D), (3, 155, D), (4, 199, D), (5, 200, D),
                                (6, None, D), (7, 150, None)],
                               "id int, card_key long, file_processing_date date")
    out = RANGES.join_account_range(tx, periods, 1, attributes=("country",))
    got = {r["id"]: r["table_key"] for r in out.collect()}
    assert got == {1: None, 2: 199, 3: 199, 4: 199, 5: None, 6: None, 7: None}


def landed(spark, rows):
    """Landed lines (all invented) from file id, line number and sequence number."""
    return spark.createDataFrame(
        [(f, n, "CL1", bytearray(f"05 {key}{n}".ljust(LANDING.LINE_WIDTH).encode("latin-1"))) for f, n, key in rows],
        "file_id string, line_no long, client_id string, line binary")


def test_records_continue_in_the_next_chunk_of_a_file(spark):
    edge = LANDING.CHUNK_LINES
    rows = [("F1", 1, 0), ("F1", edge - 1, 0), ("F1", edge, 1), ("F1", edge + 1, 0), ("F1", 2 * edge, 0),
            ("F2", 5, 0), ("F2", 6, 1), ("F2", 7, 0), ("F3", edge + 3, 0), ("F3", edge + 4, 0)]
    lines = LANDING.partitioned_lines(landed(spark, rows + rows[:3]))
    numbered = REC.number_partitioned(REC.draft_lines(lines)).orderBy("file_id", "line_no").collect()
    assert [(r["file_id"], r["record"]) for r in numbered] == [
        ("F1", 0), ("F1", 1), ("F1", 1), ("F1", 2), ("F1", 3),
        ("F2", 0), ("F2", 0), ("F2", 1), ("F3", 0), ("F3", 1)]


def test_lines_are_decoded_once_before_they_are_filtered(spark):
    drafts = REC.draft_lines(LANDING.partitioned_lines(landed(spark, [("F1", 0, 0)])))
    plan = drafts._jdf.queryExecution().optimizedPlan().toString()
    # One for the lines and one for the summary of their widths, which share a shuffle.
    assert plan.count("StringDecode.decode") == 2
