"""Hourly sales sums that are kept right by small updates.

Each change to the receipts (new, late, cancelled, purged) stores only what it adds to the sums or takes from
them. The sums are those parts added up, so history is never read again, days that a change does not touch
stay as they are, and a change that is already stored is not applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "date date, hour int, receipts bigint, revenue decimal(38,2)"


def hourly_sums(receipts: DataFrame) -> DataFrame:
    """Number and total of `receipts` (once per sale_id) by date and hour; those without a time form a row of their own."""
    return receipts.groupBy(F.to_date("sale_time").alias("date"), F.hour("sale_time").alias("hour")).agg(
        F.count("*").alias("receipts"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue"))


class SalesSummaries:
    """The sums stored below `root` (shared storage). Changes are numbered in the order in which they happened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, number: int, receipts: DataFrame) -> None:
        """Receipts came in, on time or late."""
        self._store(number, hourly_sums(receipts))

    def cancel(self, number: int, receipts: DataFrame) -> None:
        """Receipts that were counted no longer count."""
        self._store(number, self._negative(hourly_sums(receipts)))

    def purge(self, number: int, before: dt.date) -> None:
        """All receipts from before `before` were deleted. Only the stored sums of earlier changes are read."""
        self._store(number, self._negative(self.sums(number).where(F.col("date") < F.lit(before))))

    def sums(self, before: int | None = None) -> DataFrame:
        """The sums after all changes, or after those numbered below `before`; hours without receipts have no row."""
        try:
            parts = self.spark.read.schema(f"{PART}, change int").parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame([], PART)
        parts = parts if before is None else parts.where(F.col("change") < before)
        return (parts.groupBy("date", "hour").agg(F.sum("receipts").alias("receipts"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
                .where("receipts <> 0"))

    @staticmethod
    def _negative(sums: DataFrame) -> DataFrame:
        return sums.select("date", "hour", (-F.col("receipts")).alias("receipts"), (-F.col("revenue")).cast("decimal(38,2)").alias("revenue"))

    def _store(self, number: int, part: DataFrame) -> None:
        path = f"{self.root}/change={number}"
        try:
            self.spark.read.text(f"{path}/_SUCCESS")
        except AnalysisException:  # not stored yet, or not to the end
            part.select("date", "hour", "receipts", "revenue").write.mode("append").parquet(path)
