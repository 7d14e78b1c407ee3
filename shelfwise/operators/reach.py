"""How many different customers each category reaches, for any range of days.

Customers cannot be added up over days, since many come back. So one sketch (HyperLogLog) is stored per
category and day, and the sketches of a range are merged when it is asked for. Adding the same receipts again leaves a
merged sketch as it is: late receipts are stored as further parts, and a repeated run does no harm.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import StoreTables

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a sketch.
PRECISION = 14


def daily_category_sketches(t: StoreTables) -> DataFrame:
    """One row per category and day of sale: the sketch of the known customers who bought from it."""
    # A sketch does not see repeated rows, so the raw tables serve.
    receipts = t.pos_sales.where("customer_id IS NOT NULL AND sale_time IS NOT NULL").select("sale_id", "customer_id", F.to_date("sale_time").alias("date"))
    receipts = receipts.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    products = t.products.select("product_id", "category_id").join(t.categories.select("category_id"), "category_id", "left_semi")
    return (t.sale_items.select("sale_id", "product_id").join(receipts, "sale_id").join(products, "product_id")
            .groupBy("category_id", "date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers")))


def store_category_sketches(t: StoreTables, path: str) -> None:
    """Add the sketches of the sales in `t` (the whole history, or only what came in since) to those below `path`."""
    # Ordered by date, so that a range of days reads only its own stretch of the files.
    daily_category_sketches(t).repartitionByRange("date").sortWithinPartitions("date").write.mode("append").parquet(path)


def category_customer_reach(spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated number of different customers per category and range of days (both ends included).

    Reads only the stored sketches below `path`. Categories without customers in a range have no row for it.
    """
    schema = "category_id bigint, from_date date, to_date date, customers bigint"
    if not ranges:
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path).where(F.col("date").between(min(r[0] for r in ranges), max(r[1] for r in ranges)))
    asked = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in dict.fromkeys(ranges)])
    within = F.filter(asked, lambda r: F.col("date").between(r["from_date"], r["to_date"]))
    return (stored.select("category_id", "customers", F.explode(within).alias("r")).groupBy("category_id", "r.from_date", "r.to_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
