"""Demand forecast for restocking.

Seasonal-average forecast by weekday: the units a product sells on a given
weekday are forecast as its average over the same weekday in the last
`weeks` weeks before the as-of date (days without sales count as zero).
Store demand follows a strong weekly rhythm, and a same-weekday average is
a robust, explainable baseline that a restocking team can check by hand.

Everything is an aggregate: lines are joined to their receipts once,
summed per (product, weekday) with map-side combining, and spread over the
forecast dates by a per-product explode of a fixed-size date list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import date_literal, days_before, ts_literal
from shelfwise.sources.tables import StoreTables


def demand_forecast(t: StoreTables, as_of: dt.date, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast units per product for each day from `as_of` to `as_of` +
    `horizon` - 1: product_id, forecast_date, forecast_units (double)."""
    window = (F.col("sale_time") >= days_before(as_of, 7 * weeks)) & (F.col("sale_time") < ts_literal(as_of))
    receipts = t.receipts_by_line_tasks(window).select("sale_id", F.dayofweek("sale_time").alias("weekday"))
    per_weekday = (
        t.lines().select("sale_id", "product_id", "quantity").join(receipts, "sale_id")
        .groupBy("product_id", "weekday").agg((F.sum("quantity") / F.lit(weeks)).alias("forecast_units"))
    )
    dates = F.array(*[date_literal(as_of + dt.timedelta(days=i)) for i in range(horizon)])
    grid = t.products.select("product_id", F.explode(dates).alias("forecast_date")).withColumn(
        "weekday", F.dayofweek("forecast_date"))
    return grid.join(per_weekday, ["product_id", "weekday"], "left").select(
        "product_id", "forecast_date", F.coalesce("forecast_units", F.lit(0.0)).cast("double").alias("forecast_units"))


def restock_plan(t: StoreTables, as_of: dt.date, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Per product: forecast units over the horizon, current stock and the
    units to order so that stock covers the forecast (0 when it does)."""
    total = demand_forecast(t, as_of, horizon, weeks).groupBy("product_id").agg(
        F.sum("forecast_units").alias("forecast_units"))
    need = F.greatest(F.ceil(F.col("forecast_units") - F.col("stock_quantity")), F.lit(0)).cast("bigint")
    return t.products.select("product_id", "name", "stock_quantity").join(total, "product_id").select(
        "product_id", "name", "stock_quantity", "forecast_units", need.alias("order_units"))


DEMAND_FORECAST_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_sales
           WHERE sale_time >= TIMESTAMP '2025-12-04 00:00:00' AND sale_time < TIMESTAMP '2026-01-01 00:00:00'),
w AS (SELECT l.product_id, dayofweek(s.sale_time) AS wd, SUM(l.quantity) / 4.0 AS f
      FROM (SELECT DISTINCT * FROM sale_items) l JOIN s ON l.sale_id = s.sale_id GROUP BY 1, 2),
g AS (SELECT p.product_id, CAST(d AS DATE) AS forecast_date
      FROM products p, range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-08', INTERVAL 1 DAY) t(d))
SELECT g.product_id, g.forecast_date, COALESCE(w.f, 0.0) AS forecast_units
FROM g LEFT JOIN w ON g.product_id = w.product_id AND w.wd = dayofweek(g.forecast_date)
"""

RESTOCK_PLAN_SQL = """
WITH f AS (SELECT product_id, SUM(forecast_units) AS forecast_units FROM (""" + DEMAND_FORECAST_SQL + """) GROUP BY 1)
SELECT p.product_id, p.name, p.stock_quantity, f.forecast_units,
       GREATEST(CAST(ceil(f.forecast_units - p.stock_quantity) AS BIGINT), 0) AS order_units
FROM products p JOIN f ON p.product_id = f.product_id
"""
