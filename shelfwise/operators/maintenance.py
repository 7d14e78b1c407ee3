"""Table-maintenance jobs driven by the back-office change feed, plus the
purge, notification and deletion jobs.

Each job takes the change requests (or parameters) and the current tables
and returns a `JobResult`: the job's report, the new state of every table it
changes and the rejected requests with their reason. Parquet files are not
updated in place; `JobResult.write` writes the new states to a new location,
never over a path that is being read.

Requests are read once per request_id (the feed may deliver a request
twice) and an action matches after trimming spaces and upper-casing. When a
target is changed several times, the request with the latest requested_at
wins and ties go to the larger request_id; that choice is an aggregate of
`max(struct(requested_at, request_id, value))`, which Spark combines
map-side, so a target changed millions of times never gathers in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import days_before, ratio_half_up, ts_literal
from shelfwise.functions.frames import latest_per_key
from shelfwise.sources.tables import StoreTables


@dataclass
class JobResult:
    """Output of a maintenance job.

    `tables` hold complete new states of changed tables; `appended` holds
    rows to add to a table (new receipts, lines, notifications, admitted
    rows); `rejected` the refused requests with their reason.
    """

    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None
    appended: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, out_dir: str, mode: str = "errorifexists") -> None:
        """Write new table states to `<out_dir>/<table>`, rows to append to
        `<out_dir>/<table>_appended` and rejected requests to
        `<out_dir>/rejected`, as Parquet."""
        root = out_dir.rstrip("/")
        for name, df in self.tables.items():
            df.write.mode(mode).parquet(f"{root}/{name}")
        for name, df in self.appended.items():
            df.write.mode(mode).parquet(f"{root}/{name}_appended")
        if self.rejected is not None:
            self.rejected.write.mode(mode).parquet(f"{root}/rejected")

    def append_to(self, tables_root: str) -> None:
        """Append the new rows to the tables stored as
        `<tables_root>/<table>.parquet` folders (appending adds files and
        never rewrites the files being read)."""
        for name, df in self.appended.items():
            df.write.mode("append").parquet(f"{tables_root.rstrip('/')}/{name}.parquet")


def requests_for(t: StoreTables, action: str) -> DataFrame:
    """Change requests of one action, once per request_id."""
    return t.change_requests.dropDuplicates(["request_id"]).where(F.upper(F.trim(F.col("action"))) == action)


def _validate(requests: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """Add `reason`: the first broken rule's label, or null."""
    reason = F.lit(None).cast("string")
    for broken, label in reversed(rules):
        reason = F.when(broken, F.lit(label)).otherwise(reason)
    return requests.withColumn("reason", reason)


def _check_target(requests: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add `_known`: whether target_id names a row of `keys`."""
    known = keys.select(F.col(key).alias("target_id")).distinct().withColumn("_known", F.lit(True))
    return requests.join(known, "target_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def _split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = checked.where(F.col("reason").isNull()).drop("reason", "_known")
    rejected = checked.where(F.col("reason").isNotNull()).drop("_known")
    return accepted, rejected


def _target_rules(value: str | None, unknown: str, extra: list[tuple[Column, str]] | None = None):
    rules = [(F.col("target_id").isNull(), "missing target")]
    if value is not None:
        rules.append((F.col(value).isNull(), f"missing {value}"))
    rules += extra or []
    rules.append((~F.col("_known"), unknown))
    return rules


def _accept(t: StoreTables, action: str, keys: DataFrame, key: str, value: str | None, unknown: str,
            extra: list[tuple[Column, str]] | None = None) -> tuple[DataFrame, DataFrame]:
    checked = _validate(_check_target(requests_for(t, action), keys, key), _target_rules(value, unknown, extra))
    return _split(checked)


def adjust_stock(t: StoreTables) -> JobResult:
    """Add the amounts of ADD_STOCK requests to product stock (may go
    negative). Requests without product or amount, or for unknown products,
    are rejected."""
    accepted, rejected = _accept(t, "ADD_STOCK", t.products, "product_id", "amount", "unknown product")
    deltas = accepted.groupBy(F.col("target_id").alias("product_id")).agg(
        F.sum("amount").alias("delta"), F.count(F.lit(1)).alias("requests"))
    joined = t.products.join(deltas, "product_id", "left")
    new_stock = (F.col("stock_quantity") + F.coalesce("delta", F.lit(0))).cast("bigint")
    report = joined.select("product_id", "name", new_stock.alias("stock_quantity"),
                           F.coalesce("delta", F.lit(0)).cast("bigint").alias("delta"),
                           F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))
    products = joined.withColumn("stock_quantity", new_stock.cast("int")).select(*t.products.columns)
    return JobResult(report, {"products": products}, rejected)


def _set_latest(t: StoreTables, action: str, target: DataFrame, key: str, value: str, column: str,
                unknown: str, extra: list[tuple[Column, str]] | None = None):
    accepted, rejected = _accept(t, action, target, key, value, unknown, extra)
    latest = latest_per_key(accepted.withColumnRenamed("target_id", key), key, ["requested_at", "request_id"],
                            [value]).withColumn("_changed", F.lit(True))
    joined = target.join(latest, key, "left")
    new_value = F.when(F.col("_changed"), F.col(value).cast(target.schema[column].dataType)).otherwise(F.col(column))
    changed = F.coalesce("_changed", F.lit(False))
    return joined.withColumn(column, new_value).withColumn("changed", changed), rejected


def set_stock_levels(t: StoreTables) -> JobResult:
    """Set product stock from SET_STOCK requests, the latest per product
    winning. Applying the same requests twice gives the same table."""
    joined, rejected = _set_latest(t, "SET_STOCK", t.products, "product_id", "amount", "stock_quantity",
                                   "unknown product")
    report = joined.select("product_id", "name", "stock_quantity", "changed")
    return JobResult(report, {"products": joined.select(*t.products.columns)}, rejected)


def set_product_thresholds(t: StoreTables) -> JobResult:
    """Set low-stock thresholds from SET_THRESHOLD requests, the latest per
    product winning."""
    joined, rejected = _set_latest(t, "SET_THRESHOLD", t.products, "product_id", "amount", "low_stock_threshold",
                                   "unknown product")
    report = joined.select("product_id", "low_stock_threshold", "changed")
    return JobResult(report, {"products": joined.select(*t.products.columns)}, rejected)


def set_supplier_reliability(t: StoreTables) -> JobResult:
    """Set reliability scores from SET_RELIABILITY requests; only scores
    from 0 to 100 are accepted, the latest per supplier winning."""
    out_of_range = (F.col("amount") < 0) | (F.col("amount") > 100)
    joined, rejected = _set_latest(t, "SET_RELIABILITY", t.suppliers, "supplier_id", "amount", "reliability_score",
                                   "unknown supplier", [(out_of_range, "score out of range")])
    report = joined.select("supplier_id", "reliability_score", "changed")
    return JobResult(report, {"suppliers": joined.select(*t.suppliers.columns)}, rejected)


def set_category_threshold(t: StoreTables) -> JobResult:
    """Give every product of a category the threshold of the latest
    SET_CATEGORY_THRESHOLD request for that category, and report how many
    products each accepted category holds."""
    accepted, rejected = _accept(t, "SET_CATEGORY_THRESHOLD", t.categories, "category_id", "amount",
                                 "unknown category")
    latest = latest_per_key(accepted.withColumnRenamed("target_id", "category_id"), "category_id",
                            ["requested_at", "request_id"], ["amount"])
    counts = t.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    report = latest.join(counts, "category_id", "left").select(
        "category_id", F.col("amount").cast("int").alias("low_stock_threshold"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("products_updated"))
    products = (
        t.products.join(latest.withColumnRenamed("amount", "_new"), "category_id", "left")
        .withColumn("low_stock_threshold",
                    F.when(F.col("_new").isNotNull(), F.col("_new").cast("int")).otherwise(F.col("low_stock_threshold")))
        .select(*t.products.columns)
    )
    return JobResult(report, {"products": products}, rejected)


def apply_clearance_prices(t: StoreTables) -> JobResult:
    """Apply SET_PRICE requests (latest per product wins; a missing or
    negative price, or an unknown product, is rejected) and report old
    price, new price and the discount in percent, rounded half up to one
    decimal (null when the old price is 0)."""
    negative = F.col("new_price") < 0
    accepted, rejected = _accept(t, "SET_PRICE", t.products, "product_id", "new_price", "unknown product",
                                 [(negative, "negative new_price")])
    latest = latest_per_key(accepted.withColumnRenamed("target_id", "product_id"), "product_id",
                            ["requested_at", "request_id"], ["new_price"])
    changed = t.products.join(latest, "product_id")
    old, new = F.col("price"), F.col("new_price")
    pct = F.when(old == 0, F.lit(None)).otherwise(ratio_half_up((old - new) * 100, old, 1))
    report = changed.select("product_id", "name", old.alias("old_price"), new.cast("decimal(12,2)").alias("new_price"),
                            pct.cast("decimal(10,1)").alias("discount_pct"))
    products = (
        t.products.join(latest, "product_id", "left")
        .withColumn("price", F.coalesce(F.col("new_price"), F.col("price")).cast("decimal(12,2)"))
        .select(*t.products.columns)
    )
    return JobResult(report, {"products": products}, rejected)


def apply_recommended_clearance(t: StoreTables, as_of: dt.date) -> JobResult:
    """Set every clearance candidate's price to its recommended clearance
    price (see `inventory.clearance_pricing`) and report old price, new
    price and discount percent, as `apply_clearance_prices` does for
    requested prices."""
    from shelfwise.operators.inventory import clearance_pricing

    new = clearance_pricing(t, as_of).select("product_id", F.col("recommended_price").alias("new_price"))
    old, price = F.col("price"), F.col("new_price")
    pct = F.when(old == 0, F.lit(None)).otherwise(ratio_half_up((old - price) * 100, old, 1))
    report = t.products.join(new, "product_id").select(
        "product_id", "name", old.alias("old_price"), price.cast("decimal(12,2)").alias("new_price"),
        pct.cast("decimal(10,1)").alias("discount_pct"))
    products = (t.products.join(new, "product_id", "left")
                .withColumn("price", F.coalesce(F.col("new_price"), F.col("price")).cast("decimal(12,2)"))
                .select(*t.products.columns))
    return JobResult(report, {"products": products})


def _delete_people(t: StoreTables, action: str, people: DataFrame, key: str) -> JobResult:
    accepted, rejected = _accept(t, action, people, key, None, f"unknown {key.split('_')[0]}")
    deleted = accepted.select(F.col("target_id").alias(key)).distinct().withColumn("_deleted", F.lit(True))
    remaining = people.join(deleted, key, "left_anti")
    cleared = F.when(F.col("_deleted"), F.lit(None).cast("bigint")).otherwise(F.col(key))
    sales = t.pos_sales.join(deleted, key, "left").withColumn(key, cleared).select(*t.pos_sales.columns)
    report = t.receipts().join(deleted, key, "left").select("sale_id", cleared.alias(key))
    return JobResult(report, {key.replace("_id", "s"): remaining, "pos_sales": sales}, rejected)


def delete_customers(t: StoreTables) -> JobResult:
    """Remove customers named by DELETE_CUSTOMER requests and clear their id
    on past receipts (the set-null rule of the receipts' foreign key)."""
    return _delete_people(t, "DELETE_CUSTOMER", t.customers, "customer_id")


def delete_employees(t: StoreTables) -> JobResult:
    """Remove employees named by DELETE_EMPLOYEE requests and clear their id
    on past receipts."""
    return _delete_people(t, "DELETE_EMPLOYEE", t.employees, "employee_id")


def purge_old_sales(t: StoreTables, as_of: dt.date, days: int = 365) -> JobResult:
    """Delete receipts from before midnight of `as_of` minus `days` days,
    and their lines; receipts without a time are kept, as are lines of
    missing receipts. The report counts distinct receipts and lines."""
    old = F.coalesce(F.col("sale_time") < days_before(as_of, days), F.lit(False))
    purged_ids = t.pos_sales.where(old).select("sale_id").distinct()
    sales = t.pos_sales.where(~old)
    lines = t.sale_items.join(purged_ids, "sale_id", "left_anti")
    purged_lines = t.sale_items.join(purged_ids, "sale_id", "left_semi")
    receipts = t.pos_sales.agg(F.countDistinct(F.when(old, F.col("sale_id"))).alias("receipts_purged"),
                               F.countDistinct(F.when(~old, F.col("sale_id"))).alias("receipts_kept"))
    counts = (receipts
              .crossJoin(purged_lines.agg(F.countDistinct("sale_item_id").alias("lines_purged")))
              .crossJoin(lines.agg(F.countDistinct("sale_item_id").alias("lines_kept"))))
    return JobResult(counts, {"pos_sales": sales, "sale_items": lines})


PURGE_OLD_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_sales), l AS (SELECT DISTINCT * FROM sale_items),
p AS (SELECT sale_id FROM s WHERE sale_time < TIMESTAMP '2025-01-01 00:00:00')
SELECT (SELECT COUNT(*) FROM p) AS receipts_purged, (SELECT COUNT(*) FROM s) - (SELECT COUNT(*) FROM p) AS receipts_kept,
       (SELECT COUNT(*) FROM l WHERE sale_id IN (SELECT sale_id FROM p)) AS lines_purged,
       (SELECT COUNT(*) FROM l WHERE sale_id NOT IN (SELECT sale_id FROM p)) AS lines_kept
"""


def mark_notifications_read(t: StoreTables, run_ts: dt.datetime) -> JobResult:
    """Mark every notification whose status is exactly 'unread' as read at
    `run_ts`; other rows keep status and read_at. Idempotent."""
    unread = F.col("status") == "unread"
    new = (t.notifications
           .withColumn("read_at", F.when(unread, ts_literal(run_ts)).otherwise(F.col("read_at")))
           .withColumn("status", F.when(unread, F.lit("read")).otherwise(F.col("status"))))
    return JobResult(new.select("notification_id", "status", "read_at"), {"notifications": new})


MARK_NOTIFICATIONS_READ_SQL = """
SELECT notification_id, CASE WHEN status = 'unread' THEN 'read' ELSE status END AS status,
       CASE WHEN status = 'unread' THEN TIMESTAMP '2026-01-08 09:00:00' ELSE read_at END AS read_at
FROM notifications
"""


def create_low_stock_notifications(t: StoreTables, run_ts: dt.datetime) -> JobResult:
    """One unread low_stock notification per product strictly below its
    threshold, created at `run_ts`.

    New ids continue after the largest existing id: id = max id + 1 +
    (product_id - smallest qualifying product_id). Product ids are unique,
    so the new ids are unique and unused, and no global row numbering (a
    single-task window) is needed.
    """
    low = t.products.where(F.col("stock_quantity") < F.col("low_stock_threshold"))
    message = F.format_string("Low stock: %s has %d units left (threshold %d)", F.col("name"),
                              F.col("stock_quantity"), F.col("low_stock_threshold"))
    new = low.select("product_id", message.alias("message"), F.lit("low_stock").alias("notification_type"),
                     F.lit("unread").alias("status"), ts_literal(run_ts).alias("created_at"),
                     F.lit(None).cast("timestamp_ntz").alias("read_at"))
    base = t.notifications.agg(F.coalesce(F.max("notification_id"), F.lit(0)).alias("_max"))
    first = low.agg(F.min("product_id").alias("_min"))
    with_ids = new.crossJoin(base).crossJoin(first).withColumn(
        "notification_id", F.col("_max") + 1 + F.col("product_id") - F.col("_min"))
    appended = with_ids.select(*t.notifications.columns)
    return JobResult(new, {"notifications": t.notifications.unionByName(appended)},
                     appended={"notifications": appended})


def create_notifications(t: StoreTables, run_ts: dt.datetime) -> JobResult:
    """Unread alerts with the text and type that each row of `notifications` submits.

    A submission is refused when it names an unknown product; one that names none is general.
    New ids keep the submissions' distances and start after the largest existing id.
    """
    known = t.products.select("product_id", F.lit(True).alias("_known"))
    given = t.notifications.select("notification_id", "product_id", "message", "notification_type")
    # Submissions without a product match nothing, so they stay out of the join.
    named = given.where("product_id IS NOT NULL").join(known, "product_id", "left")
    accepted = named.where("_known").drop("_known").unionByName(given.where("product_id IS NULL"))
    new = accepted.select(
        F.col("notification_id").alias("submission_id"), "product_id", "message",
        F.coalesce("notification_type", F.lit("low_stock")).alias("notification_type"), F.lit("unread").alias("status"),
        ts_literal(run_ts).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("read_at"))
    ids = t.notifications.agg((F.max("notification_id") - F.min("notification_id") + 1).alias("_shift"))
    appended = new.crossJoin(ids).withColumn("notification_id", F.col("submission_id") + F.col("_shift")).select(*t.notifications.columns)
    rejected = named.where("_known IS NULL").drop("_known").withColumn("reason", F.lit("unknown product"))
    return JobResult(new, {"notifications": t.notifications.unionByName(appended)}, rejected, {"notifications": appended})


def _requests_sql(action: str, valid: str) -> str:
    return (f"(SELECT * FROM (SELECT DISTINCT * FROM change_requests) WHERE upper(trim(action)) = '{action}' "
            f"AND target_id IS NOT NULL AND {valid})")


def _latest_sql(action: str, valid: str, value: str) -> str:
    return (f"(SELECT target_id, {value} FROM (SELECT *, row_number() OVER (PARTITION BY target_id "
            f"ORDER BY requested_at DESC, request_id DESC) AS rn FROM {_requests_sql(action, valid)}) WHERE rn = 1)")


ADJUST_STOCK_SQL = f"""
WITH a AS (SELECT target_id, SUM(amount) AS delta, COUNT(*) AS n
           FROM {_requests_sql('ADD_STOCK', 'amount IS NOT NULL AND target_id IN (SELECT product_id FROM products)')}
           GROUP BY target_id)
SELECT p.product_id, p.name, p.stock_quantity + COALESCE(a.delta, 0) AS stock_quantity,
       COALESCE(a.delta, 0) AS delta, COALESCE(a.n, 0) AS requests
FROM products p LEFT JOIN a ON p.product_id = a.target_id
"""

SET_STOCK_LEVELS_SQL = f"""
WITH w AS {_latest_sql('SET_STOCK', 'amount IS NOT NULL AND target_id IN (SELECT product_id FROM products)', 'amount')}
SELECT p.product_id, p.name, CASE WHEN w.target_id IS NULL THEN p.stock_quantity ELSE w.amount END AS stock_quantity,
       w.target_id IS NOT NULL AS changed
FROM products p LEFT JOIN w ON p.product_id = w.target_id
"""

SET_PRODUCT_THRESHOLDS_SQL = f"""
WITH w AS {_latest_sql('SET_THRESHOLD', 'amount IS NOT NULL AND target_id IN (SELECT product_id FROM products)', 'amount')}
SELECT p.product_id, CASE WHEN w.target_id IS NULL THEN p.low_stock_threshold ELSE w.amount END AS low_stock_threshold,
       w.target_id IS NOT NULL AS changed
FROM products p LEFT JOIN w ON p.product_id = w.target_id
"""

SET_SUPPLIER_RELIABILITY_SQL = f"""
WITH w AS {_latest_sql('SET_RELIABILITY', 'amount BETWEEN 0 AND 100 AND target_id IN (SELECT supplier_id FROM suppliers)', 'amount')}
SELECT s.supplier_id, CASE WHEN w.target_id IS NULL THEN s.reliability_score ELSE w.amount END AS reliability_score,
       w.target_id IS NOT NULL AS changed
FROM suppliers s LEFT JOIN w ON s.supplier_id = w.target_id
"""

SET_CATEGORY_THRESHOLD_SQL = f"""
WITH w AS {_latest_sql('SET_CATEGORY_THRESHOLD', 'amount IS NOT NULL AND target_id IN (SELECT category_id FROM categories)', 'amount')}
SELECT w.target_id AS category_id, w.amount AS low_stock_threshold,
       (SELECT COUNT(*) FROM products p WHERE p.category_id = w.target_id) AS products_updated
FROM w
"""

APPLY_CLEARANCE_PRICES_SQL = f"""
WITH w AS {_latest_sql('SET_PRICE', 'new_price IS NOT NULL AND new_price >= 0 AND target_id IN (SELECT product_id FROM products)', 'new_price')}
SELECT p.product_id, p.name, p.price AS old_price, w.new_price,
       CASE WHEN p.price = 0 THEN NULL ELSE
       CAST(sign((p.price - w.new_price) * p.price) * ((2 * abs(CAST((p.price - w.new_price) * 100 * 100 * 10 AS HUGEINT)) + abs(CAST(p.price * 100 AS HUGEINT)))
            // (2 * abs(CAST(p.price * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 10 END AS discount_pct
FROM products p JOIN w ON p.product_id = w.target_id
"""

DELETE_CUSTOMERS_SQL = f"""
WITH d AS (SELECT DISTINCT target_id FROM {_requests_sql('DELETE_CUSTOMER', 'target_id IN (SELECT customer_id FROM customers)')})
SELECT s.sale_id, CASE WHEN s.customer_id IN (SELECT target_id FROM d) THEN NULL ELSE s.customer_id END AS customer_id
FROM (SELECT DISTINCT * FROM pos_sales) s
"""

DELETE_EMPLOYEES_SQL = f"""
WITH d AS (SELECT DISTINCT target_id FROM {_requests_sql('DELETE_EMPLOYEE', 'target_id IN (SELECT employee_id FROM employees)')})
SELECT s.sale_id, CASE WHEN s.employee_id IN (SELECT target_id FROM d) THEN NULL ELSE s.employee_id END AS employee_id
FROM (SELECT DISTINCT * FROM pos_sales) s
"""

CREATE_LOW_STOCK_NOTIFICATIONS_SQL = """
SELECT product_id, 'low_stock' AS notification_type, 'unread' AS status,
       TIMESTAMP '2026-01-08 09:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS read_at
FROM products WHERE stock_quantity < low_stock_threshold
"""
