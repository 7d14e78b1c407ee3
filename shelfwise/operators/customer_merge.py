"""Merging customers who registered more than once.

Customers belong together when they share a phone or an email, directly or through others. The groups
are found by passing the smallest id of a group along: to everyone who shares a contact, and to the
record whose id was held before. Ids travel twice as far with each round, so that the number of rounds
follows the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import join_known
from shelfwise.operators.maintenance import JobResult
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import StoreTables

CONTACTS = ("phone", "email")


def _given(column: str) -> Column:
    """The value without surrounding spaces; null if nothing is left."""
    value = F.trim(column)
    return F.when(value != "", value)


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, survivor_id) of all customers who share a phone or an email with another.

    A contact that very many customers hold is never gathered: it only ever has a minimum taken and sent back.
    """
    checkpoint_root(customers.sparkSession)
    held = customers.select("customer_id", F.explode(F.array(*[
        F.when(_given(c).isNotNull(), F.struct(F.lit(c).alias("kind"), _given(c).alias("value"))) for c in CONTACTS])).alias("contact")).where("contact IS NOT NULL")
    shared = held.groupBy("contact").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).where("first < last")
    held = held.join(shared.select("contact"), "contact").checkpoint()
    groups = held.select("customer_id", F.col("customer_id").alias("survivor_id")).distinct()
    while True:
        members = held.join(groups, "customer_id")
        least = members.groupBy("contact").agg(F.min("survivor_id").alias("least"))
        heard = members.join(least, "contact").where("least < survivor_id")
        news = (heard.select("customer_id", "least").unionByName(heard.select(F.col("survivor_id").alias("customer_id"), "least"))
                .groupBy("customer_id").agg(F.min("least").alias("least")))
        of_survivor = news.select(F.col("customer_id").alias("survivor_id"), F.col("least").alias("further"))
        moved = F.least("survivor_id", "least", "further")
        groups = (groups.join(news, "customer_id", "left").join(of_survivor, "survivor_id", "left")
                  .select("customer_id", moved.alias("survivor_id"), (moved < F.col("survivor_id")).alias("moved")).checkpoint())
        if groups.where("moved").isEmpty():
            return groups.drop("moved")
        groups = groups.drop("moved")


def merge_duplicate_customers(t: StoreTables) -> JobResult:
    """Merge customers who share a phone or an email (case matters, surrounding spaces do not) into the smallest id.

    The report has the survivor of every customer, the size of the group and the receipts that the survivor has
    afterwards. The surviving record keeps its own details; what it lacks is taken from the others, in the order of
    their ids, and it counts as registered when the first of them was. Merging once more changes nothing.
    """
    customers = t.customers
    survivors = customers.join(duplicate_groups(customers), "customer_id", "left").withColumn(
        "survivor_id", F.coalesce("survivor_id", "customer_id"))
    first = lambda c: F.min(F.when(_given(c).isNotNull(), F.struct("customer_id", c)))[c].alias(c)
    merged = survivors.groupBy("survivor_id").agg(
        *[first(c) for c in ("name", *CONTACTS, "address")], F.min("created_at").alias("created_at"), F.count("*").alias("group_size"))
    own = customers.select(F.col("customer_id").alias("survivor_id"), *[F.col(c).alias(f"_{c}") for c in ("name", *CONTACTS, "address")])
    # Blank details stay as they were stored where nobody in the group has better ones.
    kept = merged.join(own, "survivor_id").select(F.col("survivor_id").alias("customer_id"), *[
        F.coalesce(c, f"_{c}").alias(c) for c in ("name", *CONTACTS, "address")], "created_at").select(*customers.columns)
    moved = survivors.where("survivor_id <> customer_id").select("customer_id", "survivor_id")
    renamed = lambda sales: join_known(sales, moved, "customer_id").withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).drop("survivor_id")
    receipts = (renamed(t.receipts().where("customer_id IS NOT NULL")).groupBy(F.col("customer_id").alias("survivor_id"))
                .agg(F.count("*").alias("receipts")))
    report = (survivors.select("customer_id", "survivor_id").join(merged.select("survivor_id", "group_size"), "survivor_id")
              .join(receipts, "survivor_id", "left").select("customer_id", "survivor_id", "group_size", F.coalesce("receipts", F.lit(0)).alias("receipts")))
    return JobResult(report, {"customers": kept, "pos_sales": renamed(t.pos_sales).select(*t.pos_sales.columns)})
