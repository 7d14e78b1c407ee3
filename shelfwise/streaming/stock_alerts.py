"""Low-stock alerts raised while back-office changes arrive.

A product is low while its stock is below its threshold. One alert is raised whenever a request makes
a product low that was not low just before, so a product that stays low raises no second one until it
has recovered. Stock and thresholds are carried from batch to batch in a state folder. Each batch
writes whole folders of its own, worked out from those of earlier batches, so a batch that is repeated
after a failure leaves the same alerts, once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.frames import exclusive_running_sum, tasks_for
from shelfwise.sources.schemas import CHANGE_REQUESTS
from shelfwise.sources.tables import StoreTables, stream_pattern

PRODUCT_ACTIONS = ("ADD_STOCK", "SET_STOCK", "SET_THRESHOLD")
ALERT = "request_id bigint, product_id bigint, stock_quantity bigint, low_stock_threshold int"
PLACE = ["_mtime", "_file", "_row"]
# Requests to a busy product are worked through in stretches of so many rows of a file, each in its own task.
STRETCH = 1 << 16


def levels_after_each(steps: DataFrame) -> DataFrame:
    """Add `stock`, `threshold` and `was_low` (just before) to each step.

    A step has its `place` and `stretch` (both in order of arrival), the product's `stock_quantity` and
    `low_stock_threshold` before all steps, and one of `stock_set`, `stock_added` and `threshold_set`.
    """
    inside = Window.partitionBy("product_id", "stretch").orderBy("place")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    added = F.coalesce("stock_added", F.lit(0))
    # Stock is the sum of what was added plus a base, which every count of the shelf sets anew.
    steps = steps.withColumn("_added", F.sum(added).over(so_far))
    steps = steps.withColumns({"_base": F.last(F.col("stock_set") - F.col("_added"), True).over(so_far),
                               "_threshold": F.last("threshold_set", True).over(so_far)})
    ends = steps.groupBy("product_id", "stretch").agg(
        F.sum(added).alias("_total"), F.max_by("_base", "place").alias("_end_base"), F.max_by("_threshold", "place").alias("_end_threshold"))
    earlier = Window.partitionBy("product_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    ends = ends.select("product_id", "stretch", "_before", F.last(F.col("_end_base") - F.col("_before"), True).over(earlier).alias("_carried"),
                       F.last("_end_threshold", True).over(earlier).alias("_carried_threshold"))
    opening = F.col("_before") + F.coalesce("_carried", "stock_quantity")
    opening_threshold = F.coalesce("_carried_threshold", "low_stock_threshold")
    known = steps.join(ends, ["product_id", "stretch"]).withColumns({
        "stock": F.col("_added") + F.coalesce("_base", opening), "threshold": F.coalesce("_threshold", opening_threshold)})
    low = F.coalesce(F.col("stock") < F.col("threshold"), F.lit(False))
    opened_low = F.coalesce(opening < opening_threshold, F.lit(False))
    return known.withColumn("was_low", F.coalesce(F.lag(low).over(inside), opened_low)).drop(
        "_added", "_base", "_threshold", "_before", "_carried", "_carried_threshold")


class StockAlerts:
    """Alerts of one stream: the tables at its start and the folder (on shared storage) that keeps its state."""

    def __init__(self, tables: StoreTables, state_dir: str):
        self.t, self.spark, self.state = tables, tables.spark, state_dir.rstrip("/")

    def _before(self, name: str, batch_id: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.state}/{name}").where(F.col("batch_id") < batch_id)
        except AnalysisException:
            return None

    def _store(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.state}/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def levels(self, batch_id: int = 1 << 31) -> DataFrame:
        """Stock and threshold of every product after the batches before `batch_id`."""
        stored = self._before("levels", batch_id)
        last = None if stored is None else stored.agg(F.max("batch_id")).first()[0]
        if last is not None:
            return stored.where(F.col("batch_id") == last).drop("batch_id")
        return self.t.products.dropDuplicates(["product_id"]).select(
            "product_id", "category_id", F.col("stock_quantity").cast("long").alias("stock_quantity"), "low_stock_threshold")

    def _fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's requests at the place of their first copy, without those that an earlier batch brought."""
        first = batch.groupBy("request_id").agg(F.min_by(F.struct(*batch.columns), F.struct(*PLACE)).alias("r")).select("r.*")
        seen = self._before("requests", batch_id)
        if seen is not None:
            # Request numbers mostly rise, so their range keeps old files unread.
            low, high = first.agg(F.min("request_id"), F.max("request_id")).first()
            first = first.join(seen.where(F.col("request_id").between(low, high)).select("request_id"), "request_id", "left_anti")
        return self._store(first, "requests", batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch: columns of change_requests, and the place in the feed as `_mtime`, `_file` and `_row`."""
        action = F.upper(F.trim("action"))
        requests = self._fresh(batch, batch_id).where("target_id IS NOT NULL AND amount IS NOT NULL").select(
            "request_id", "requested_at", "target_id", action.alias("action"), F.struct(*PLACE).alias("place"),
            F.struct("_mtime", "_file", F.expr(f"_row div {STRETCH}").alias("part")).alias("stretch"),
            F.when(action == "SET_STOCK", F.col("amount").cast("long")).alias("stock_set"),
            F.when(action == "ADD_STOCK", F.col("amount").cast("long")).alias("stock_added"),
            F.when(action.isin("SET_THRESHOLD", "SET_CATEGORY_THRESHOLD"), F.col("amount")).alias("threshold_set"))
        own = requests.where(F.col("action").isin(*PRODUCT_ACTIONS)).withColumnRenamed("target_id", "product_id")
        # Products of a category with equal levels and no requests of their own fare alike, so one of them stands for all.
        # Without that, requests for a category times its products would be worked through, and both grow with the store.
        alike = Window.partitionBy("category_id", "stock_quantity", "low_stock_threshold", F.when(F.col("_own"), F.col("product_id")))
        levels = (self.levels(batch_id).join(own.select("product_id", F.lit(True).alias("_own")).distinct(), "product_id", "left")
                  .withColumn("leader", F.min("product_id").over(alike)).drop("_own"))
        leaders = levels.where("product_id = leader").drop("leader")
        shared = (requests.where("action = 'SET_CATEGORY_THRESHOLD'").withColumnRenamed("target_id", "category_id")
                  .join(self.t.categories.select("category_id"), "category_id", "left_semi"))
        steps = own.join(leaders, "product_id").unionByName(shared.join(leaders, "category_id"))
        # A few requests and products can make many steps, so they are dealt out by their own number.
        steps = steps.repartition(tasks_for(steps), "product_id", "stretch")
        done = self._store(levels_after_each(steps).withColumnRenamed("product_id", "leader"), "steps", batch_id)
        raised = done.where("stock < threshold AND NOT was_low").join(levels.select("leader", "product_id"), "leader")
        alerts = self._store(raised.select(
            "request_id", "product_id", F.col("stock").alias("stock_quantity"), F.col("threshold").alias("low_stock_threshold"),
            "requested_at"), "alerts", batch_id)
        self._notify(alerts, batch_id)
        last = done.groupBy("leader").agg(F.max_by(F.struct("stock", "threshold"), "place").alias("_last"))
        changed = F.col("_last").isNotNull()
        self._store(levels.join(last, "leader", "left").select(
            "product_id", "category_id", F.when(changed, F.col("_last.stock")).otherwise(F.col("stock_quantity")).alias("stock_quantity"),
            F.when(changed, F.col("_last.threshold")).otherwise(F.col("low_stock_threshold")).alias("low_stock_threshold")), "levels", batch_id)

    def _notify(self, alerts: DataFrame, batch_id: int) -> None:
        """Store one unread notification per alert; ids go on from the largest one in use."""
        used = self.t.notifications.select("notification_id")
        stored = self._before("notifications", batch_id)
        if stored is not None:
            used = used.unionByName(stored.select("notification_id"))
        largest = used.agg(F.max("notification_id")).first()[0] or 0
        # One request for a category may raise an alert for each of its products, so alerts are numbered in equal shares.
        share = F.pmod(F.xxhash64("request_id", "product_id"), F.lit(alerts.count() // STRETCH + 1))
        numbered = exclusive_running_sum(
            alerts.withColumns({"_all": F.lit(0), "_one": F.lit(1), "_share": share, "_alert": F.struct("product_id", "request_id")}),
            "_all", "_share", "_alert", "_one", 1, "_earlier")
        message = F.format_string("Low stock: product %d has %d units left (threshold %d)", "product_id", "stock_quantity", "low_stock_threshold")
        self._store(numbered.select(
            (F.col("_earlier") + largest + 1).alias("notification_id"), "product_id", message.alias("message"), F.lit("unread").alias("status"),
            F.lit("low_stock").alias("notification_type"), F.col("requested_at").alias("created_at"),
            F.lit(None).cast("timestamp_ntz").alias("read_at")), "notifications", batch_id)

    def alerts(self) -> DataFrame:
        """All alerts so far, with stock and threshold just after the request that caused them."""
        stored = self._before("alerts", 1 << 31)
        return self.spark.createDataFrame([], ALERT) if stored is None else stored.drop("batch_id", "requested_at")

    def notifications(self) -> DataFrame:
        """The notifications table with one unread row appended per alert."""
        stored = self._before("notifications", 1 << 31)
        return self.t.notifications if stored is None else self.t.notifications.unionByName(stored.drop("batch_id"))


def start_stock_alert_stream(alerts: StockAlerts, source_dir: str, checkpoint: str, files_per_batch: int | None = None,
                             available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start watching the change requests arriving in `source_dir` (or one such file).

    Requests count in the order of the files' times and of the rows within them.
    """
    reader = alerts.spark.readStream.schema(CHANGE_REQUESTS).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_pattern(source_dir)).select(
        *CHANGE_REQUESTS.names, F.col("_metadata.file_modification_time").alias("_mtime"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    writer = stream.writeStream.foreachBatch(alerts.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
