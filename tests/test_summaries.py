"""Stored hourly sums against sums made afresh after every change."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators.summaries import SalesSummaries, hourly_sums


def test_sums_stay_right_through_changes(spark, odd, tmp_path):
    receipts = odd.receipts()
    stored = SalesSummaries(spark, str(tmp_path / "sums"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(stored.sums()) == []
    late, gone = F.col("sale_id") % 3 == 0, F.col("sale_id") % 3 == 1
    stored.add(1, receipts.where(~late))
    assert rows(stored.sums()) == rows(hourly_sums(receipts.where(~late)))
    stored.add(2, receipts.where(late))
    assert rows(stored.sums()) == rows(hourly_sums(receipts))
    stored.cancel(3, receipts.where(gone))
    assert rows(stored.sums()) == rows(hourly_sums(receipts.where(~gone)))
    stored.purge(4, dt.date(2025, 3, 1))
    left = receipts.where(~gone & (F.col("sale_time").isNull() | (F.col("sale_time") >= "2025-03-01")))
    for change in (lambda: None, lambda: stored.add(2, receipts.where(late)), lambda: stored.purge(4, dt.date(2025, 3, 1))):
        change()  # once more
        assert rows(stored.sums()) == rows(hourly_sums(left))
    # A change leaves the parts of the others as they are, and a purge touches only hours before its day.
    assert spark.read.parquet(str(tmp_path / "sums" / "change=4")).where("date >= '2025-03-01'").isEmpty()
