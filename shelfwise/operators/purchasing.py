"""Purchases from suppliers: delivery reliability, lead times and goods received.

Deliveries arrive at least once, as identical rows. They are hash-partitioned by
order line before copies are dropped, so the totals per line need no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio_half_up
from shelfwise.operators.maintenance import JobResult
from shelfwise.session import scratch_path
from shelfwise.sources.tables import StoreTables


def _deliveries(t: StoreTables) -> DataFrame:
    return (t.table("purchase_deliveries").repartition("order_item_id")
            .dropDuplicates(["order_item_id", "delivery_id"]))


def _cancelled():
    return F.coalesce(F.upper(F.trim("status")) == "CANCELLED", F.lit(False))


def supplier_fill_rate(t: StoreTables) -> DataFrame:
    """Share of the ordered units that each supplier delivered, per month of the order.

    Cancelled orders are left out. A line counts at most what was ordered on it, so a
    surplus never makes up for another line, and goods sent back count at least as 0.
    """
    received = _deliveries(t).groupBy("order_item_id").agg(F.sum("quantity").alias("received"))
    orders = t.table("purchase_orders").where(~_cancelled()).select(
        "order_id", "supplier_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    units = F.greatest(F.lit(0), F.least(F.coalesce("received", F.lit(0)), F.col("quantity")))
    return (t.table("purchase_order_items").where("quantity > 0").join(received, "order_item_id", "left")
            .join(orders, "order_id").groupBy("supplier_id", "month")
            .agg(F.sum("quantity").alias("ordered_units"), F.sum(units).alias("received_units"))
            .withColumn("fill_rate_pct", ratio_half_up(F.col("received_units") * 100, F.col("ordered_units"), 2)
                        .cast("decimal(10,2)")))


def supplier_lead_times(t: StoreTables) -> DataFrame:
    """Calendar days from an order to its first delivery, per supplier: mean and worst.

    Goods sent back and deliveries without a time do not count. Suppliers without any
    delivered order have no row.
    """
    first = (t.table("purchase_deliveries").where("delivered_at IS NOT NULL AND quantity > 0")
             .groupBy("order_item_id").agg(F.min("delivered_at").alias("first")))
    arrived = (t.table("purchase_order_items").select("order_item_id", "order_id").join(first, "order_item_id")
               .groupBy("order_id").agg(F.min("first").alias("first")))
    days = F.datediff(F.to_date("first"), "order_date")
    return (t.table("purchase_orders").where("order_date IS NOT NULL").join(arrived, "order_id")
            .select("supplier_id", days.alias("days")).groupBy("supplier_id")
            .agg(F.count("*").alias("orders"), F.sum("days").alias("total"), F.max("days").alias("max_lead_days"))
            .select("supplier_id", "orders", ratio_half_up(F.col("total"), F.col("orders"), 2).cast("decimal(10,2)")
                    .alias("avg_lead_days"), "max_lead_days"))


def receive_deliveries(t: StoreTables) -> JobResult:
    """Adds delivered goods to stock and closes the orders that have arrived in full.

    A delivery is rejected when its order line or product is unknown or its order was
    cancelled. An order is closed when every line has received at least what was ordered;
    orders without lines stay as they are. Suppliers' last delivery dates only move forward.
    The verdicts are stored once, and every output is computed from them.
    """
    products, orders, items = t.products, t.table("purchase_orders"), t.table("purchase_order_items")
    known = products.select("product_id", F.lit(True).alias("known"))
    of_order = orders.select("order_id", "supplier_id", _cancelled().alias("cancelled"))
    reason = (F.when(F.col("cancelled").isNull(), "unknown order line").when(F.col("cancelled"), "cancelled order")
              .when(F.col("known").isNull(), "unknown product"))
    path = scratch_path(t.spark, "received-deliveries")
    (_deliveries(t).join(items.select("order_item_id", "order_id", "product_id"), "order_item_id", "left")
     .join(of_order, "order_id", "left").join(known, "product_id", "left")
     .withColumn("reason", reason).write.parquet(path))
    checked = t.spark.read.parquet(path)
    accepted = checked.where("reason IS NULL")

    received = accepted.groupBy("product_id").agg(F.sum("quantity").alias("received"))
    stocked = products.join(received, "product_id", "left").withColumn("received", F.coalesce("received", F.lit(0).cast("bigint")))
    stock = F.coalesce("stock_quantity", F.lit(0)) + F.col("received")
    report = stocked.select("product_id", "received", stock.alias("stock_quantity"))
    restocked = stocked.withColumn("stock_quantity", stock.cast("int")).select(*products.columns)

    per_line = accepted.groupBy("order_item_id").agg(F.sum("quantity").alias("arrived"))
    complete = (items.join(per_line, "order_item_id", "left").groupBy("order_id")
                .agg(F.min(F.coalesce("arrived", F.lit(0)) >= F.col("quantity")).alias("complete")))
    closed = F.col("complete") & ~_cancelled()
    new_orders = (orders.join(complete, "order_id", "left")
                  .withColumn("status", F.when(closed, "RECEIVED").otherwise(F.col("status"))).select(*orders.columns))

    latest = accepted.groupBy("supplier_id").agg(F.max(F.to_date("delivered_at")).alias("latest"))
    new_suppliers = (t.suppliers.join(latest, "supplier_id", "left")
                     .withColumn("last_delivery_date", F.greatest("last_delivery_date", "latest")).select(*t.suppliers.columns))
    rejected = checked.where("reason IS NOT NULL").select(*t.table("purchase_deliveries").columns, "reason")
    return JobResult(report, {"products": restocked, "purchase_orders": new_orders, "suppliers": new_suppliers}, rejected)
