"""Applying the back-office change feed as a whole, as if request after request.

`maintenance` has a job for each kind of change. Here all kinds are applied together in the order in
which they were requested, so that a stock count followed by a delivery, or a category's threshold
followed by a product's own, end as they would have at the counter.

Nothing is replayed one by one. Where the last request decides (prices, thresholds, scores), it is
an aggregate. Stock is folded from "set" and "add" steps in stretches of time. A person can be
deleted once: the first request does it, later ones find nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import fold_in_order, join_known
from shelfwise.operators.maintenance import JobResult
from shelfwise.sources.tables import StoreTables

# What each action changes, and the value that it needs.
TARGETS = {
    "ADD_STOCK": ("product", "amount"),
    "SET_STOCK": ("product", "amount"),
    "SET_THRESHOLD": ("product", "amount"),
    "SET_PRICE": ("product", "new_price"),
    "SET_CATEGORY_THRESHOLD": ("category", "amount"),
    "SET_RELIABILITY": ("supplier", "amount"),
    "DELETE_CUSTOMER": ("customer", None),
    "DELETE_EMPLOYEE": ("employee", None),
}
# Requests that fall into the same minute are folded in blocks of so many request numbers.
BLOCK = 1 << 16


def judged_requests(t: StoreTables) -> DataFrame:
    """The change requests, once per request_id, with `kind` (what they name), `at` (their place in the order of
    application) and `reason` (why they are refused, or null)."""
    action = F.upper(F.trim("action"))
    pick = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[action]
    requests = t.change_requests.dropDuplicates(["request_id"]).withColumns({
        "kind": pick({a: kind for a, (kind, _) in TARGETS.items()}), "action": action, "at": F.struct("requested_at", "request_id")})
    plural = {"category": "categories"}
    known = None
    for kind in dict.fromkeys(kind for kind, _ in TARGETS.values()):
        ids = t.table(plural.get(kind, f"{kind}s")).select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("target_id"))
        known = ids if known is None else known.unionByName(ids)
    known = known.distinct().withColumn("_known", F.lit(True))
    named = requests.where("kind IS NOT NULL AND target_id IS NOT NULL").join(known, ["kind", "target_id"], "left")
    rest = requests.where("kind IS NULL OR target_id IS NULL").withColumn("_known", F.lit(False))
    needs = pick({a: value for a, (_, value) in TARGETS.items() if value})
    reason = (F.when(F.col("kind").isNull(), "unknown action").when(F.col("target_id").isNull(), "missing target")
              .when((needs == "amount") & F.col("amount").isNull(), "missing amount")
              .when((needs == "new_price") & F.col("new_price").isNull(), "missing new_price")
              .when((action == "SET_PRICE") & (F.col("new_price") < 0), "negative new_price")
              .when((action == "SET_RELIABILITY") & ~F.col("amount").between(0, 100), "score out of range")
              .when(F.col("_known").isNull(), F.concat(F.lit("unknown "), "kind")))
    return named.unionByName(rest).withColumn("reason", reason).drop("_known")


def _stock_steps(accepted: DataFrame) -> DataFrame:
    """(product_id, base, added): the last stock that was set per product and what came after it."""
    sets = F.col("action") == "SET_STOCK"
    steps = accepted.where(F.col("action").isin("ADD_STOCK", "SET_STOCK")).select(
        F.col("target_id").alias("product_id"), "at", F.to_date("requested_at").alias("day"), F.col("requested_at").alias("minute"),
        F.expr(f"request_id div {BLOCK}").alias("block"), F.when(sets, F.col("amount").cast("long")).alias("base"),
        F.when(sets, 0).otherwise(F.col("amount")).cast("long").alias("added"))
    for group in (["product_id", "day", "minute", "block"], ["product_id", "day"], ["product_id"]):
        steps = fold_in_order(steps, group, "at", "base", "added")
    return steps.select("product_id", "base", "added")


def _last(accepted: DataFrame, actions: dict[str, str], key: str, value: str) -> DataFrame:
    """Per `key`, the last request of each action: its column holds `at` and `value`."""
    columns = [F.max(F.when(F.col("action") == action, F.struct("at", value))).alias(name) for action, name in actions.items()]
    return accepted.where(F.col("action").isin(*actions)).groupBy(F.col("target_id").alias(key)).agg(*columns)


def apply_change_feed(t: StoreTables) -> JobResult:
    """Apply all change requests by requested_at, ties by request_id.

    The report has each product's stock, threshold and price afterwards. New states are written for products,
    suppliers, customers, employees and, with the ids of deleted people cleared, receipts. Refused requests keep their
    reason; a second deletion of the same person is refused as well. Values that no request touches stay as they are.
    """
    judged = judged_requests(t)
    accepted = judged.where("reason IS NULL")
    prices = _last(accepted, {"SET_PRICE": "_price"}, "product_id", "new_price")
    own = _last(accepted, {"SET_THRESHOLD": "_own"}, "product_id", "amount")
    shared = _last(accepted, {"SET_CATEGORY_THRESHOLD": "_shared"}, "category_id", "amount")
    threshold = F.greatest("_own", "_shared")  # the later one; greatest skips nulls
    stock = F.coalesce(F.col("base"), F.col("stock_quantity").cast("long")) + F.coalesce("added", F.lit(0))
    changed = (t.products.join(_stock_steps(accepted), "product_id", "left").join(prices, "product_id", "left").join(own, "product_id", "left")
               .join(shared, "category_id", "left").withColumns({
                   "stock_quantity": stock, "price": F.coalesce("_price.new_price", "price").cast("decimal(12,2)"),
                   "low_stock_threshold": F.when(threshold.isNull(), F.col("low_stock_threshold")).otherwise(threshold["amount"])}))
    products = changed.withColumn("stock_quantity", F.col("stock_quantity").cast("int")).select(*t.products.columns)
    scores = _last(accepted, {"SET_RELIABILITY": "_score"}, "supplier_id", "amount")
    suppliers = t.suppliers.join(scores, "supplier_id", "left").withColumn(
        "reliability_score", F.coalesce("_score.amount", "reliability_score")).select(*t.suppliers.columns)
    tables, sales, late = {"products": products, "suppliers": suppliers}, t.pos_sales, None
    for kind in ("customer", "employee"):
        key, people = f"{kind}_id", t.table(f"{kind}s")
        requests = accepted.where(F.col("action") == f"DELETE_{kind.upper()}")
        first = requests.groupBy(F.col("target_id").alias(key)).agg(F.min("at").alias("_first"))
        tables[f"{kind}s"] = people.join(first, key, "left_anti")
        sales = join_known(sales, first, key).withColumn(key, F.when(F.col("_first").isNull(), F.col(key))).drop("_first")
        again = requests.join(first.withColumnRenamed(key, "target_id"), "target_id").where("at > _first").drop("_first")
        late = again if late is None else late.unionByName(again)
    tables["pos_sales"] = sales.select(*t.pos_sales.columns)
    rejected = judged.where("reason IS NOT NULL").unionByName(late.withColumn("reason", F.lit("already deleted")))
    report = changed.select("product_id", "stock_quantity", "low_stock_threshold", "price")
    return JobResult(report, tables, rejected.select(*t.change_requests.columns, "reason"))
