"""Posting till sale requests continuously, in arrival order.

Requests arrive as Parquet files; the arrival order is the order of the
files the stream picks up and, inside a file, its row order. Each request is
tested against the stock left by every request accepted before it (across
batches and restarts) with the rules of sequential posting.

State, kept below `state_dir` on shared storage, is written per micro-batch
in folders named by batch id, and every write replaces that folder, so a
batch that Spark replays after a failure rewrites the same files:

* `requests/batch_id=N`: the batch's distinct new requests with their
  arrival number (`_order`); a request identical to one already logged is
  dropped, so a resent copy never posts twice;
* `verdicts/batch_id=N`: reason (null when accepted) and total per request;
* `receipts/`, `lines/`, `rejected/`, `sold/` per batch: the receipts and
  lines appended, the rejected requests with their reason and the units
  taken from each product;
* `taken/batch_id=N`: units taken per product by all batches up to N, so
  the stock a batch starts from is one read of the previous snapshot rather
  than a sum over the whole history.

A request whose sale_id later turns up again with different content becomes
a 'duplicate sale_id' after the fact. The batch that brings the conflicting
request therefore decides again every request from the earliest one
involved, starting from the stock left just before it; usually that is the
batch's own first request. The final verdicts do not depend on how the feed
was cut into batches or how often the query was restarted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.posting import _verdict, line_id, prepare_requests, sequential_verdicts
from shelfwise.sources.schemas import SALE_REQUESTS
from shelfwise.sources.tables import StoreTables, stream_pattern

REQUEST_COLUMNS = list(SALE_REQUESTS.names)
# Running stock sums are cut into buckets of 2^20 arrival numbers.
BUCKET = 1 << 20


class SalePosting:
    """Posting state of one stream: tables to post against and a state folder."""

    def __init__(self, tables: StoreTables, state_dir: str):
        self.t = tables
        self.state = state_dir.rstrip("/")
        self.spark = tables.spark

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.state}/{name}"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _write_batches(self, df: DataFrame, name: str, batch_ids: list[int]) -> None:
        for k in batch_ids:
            df.where(F.col("batch_id") == k).drop("batch_id").write.mode("overwrite").parquet(
                f"{self.state}/{name}/batch_id={k}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (columns of sale_requests plus `_file`,
        `_mtime` and `_row` from the file metadata)."""
        log = self._read("requests")
        last = None if log is None else log.where(F.col("batch_id") < batch_id).agg(F.max("_order")).first()[0]
        # Arrival numbers go on from the last batch, file after file, however many files and rows there are.
        earlier = Window.orderBy("_mtime", "_file").rowsBetween(Window.unboundedPreceding, -1)
        files = batch.groupBy("_mtime", "_file").agg((F.max("_row") + 1).alias("_rows"))
        files = files.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + (0 if last is None else last + 1))
        ordered = batch.join(files, ["_mtime", "_file"]).withColumn("_order", F.col("_start") + F.col("_row"))
        fresh = (ordered.groupBy(*REQUEST_COLUMNS).agg(F.min("_order").alias("_order"))
                 .withColumn("_h", F.xxhash64(*REQUEST_COLUMNS)))
        if log is not None:
            # Only logged requests sharing a sale_id with the batch can be
            # identical to one of its rows: a semi join with the batch's
            # (small) set of ids keeps this independent of the history size.
            log = (log.where(F.col("batch_id") < batch_id)
                   .join(fresh.select("sale_id").distinct(), "sale_id", "left_semi"))
            same = [fresh[c].eqNullSafe(log[c]) for c in REQUEST_COLUMNS]
            cond = (fresh["sale_id"] == log["sale_id"]) & (fresh["_h"] == log["_h"])
            for s in same:
                cond = cond & s
            fresh = fresh.join(log, cond, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{self.state}/requests/batch_id={batch_id}")
        everything = self._read("requests").where(F.col("batch_id") <= batch_id)
        new = everything.where(F.col("batch_id") == batch_id)
        if new.isEmpty():
            return
        earlier_same_id = (everything.where(F.col("batch_id") < batch_id)
                           .join(new.select("sale_id").distinct(), "sale_id", "left_semi")
                           .agg(F.min("batch_id")).first()[0])
        # Decide again whole batches, from the batch of the earliest request
        # involved, so that every state folder is rewritten as a whole.
        first_batch = batch_id if earlier_same_id is None else earlier_same_id
        affected = everything.where(F.col("batch_id") >= first_batch)
        batch_ids = list(range(first_batch, batch_id + 1))
        stock = self._stock_before(first_batch)
        # Duplicate sale_ids are judged against every logged request with the
        # same id, read through a semi join with the affected ids only.
        same_ids = everything.join(affected.select("sale_id").distinct(), "sale_id", "left_semi")
        prepared = prepare_requests(affected, stock, self.t.customers, self.t.pos_sales,
                                    all_requests=same_ids.select(*REQUEST_COLUMNS))
        decided = sequential_verdicts(prepared.requests,
                                      prepared.lines.select("sale_id", "product_id", "quantity", "stock_quantity"),
                                      "_order", BUCKET).cache()
        verdicts = decided.select("batch_id", "sale_id", "_order", "reason", "_total")
        self._write_batches(verdicts, "verdicts", batch_ids)
        accepted = decided.where(F.col("reason").isNull())
        lines = prepared.lines.join(accepted.select("sale_id", "batch_id", "_order"), "sale_id").cache()
        w = Window.partitionBy("sale_id").orderBy("product_id")
        self._write_batches(accepted.select(
            "batch_id", "sale_id", F.col("received_at").alias("sale_time"),
            F.col("_total").cast("decimal(12,2)").alias("total_amount"), "payment_method", "customer_id",
            "employee_id"), "receipts", batch_ids)
        self._write_batches(lines.select(
            "batch_id", line_id(F.col("sale_id"), F.row_number().over(w)).alias("sale_item_id"), "sale_id",
            "product_id", F.col("quantity").cast("int").alias("quantity"), F.col("price").alias("unit_price"),
            (F.col("quantity") * F.col("price")).cast("decimal(12,2)").alias("subtotal")), "lines", batch_ids)
        sold = lines.groupBy("batch_id", "product_id").agg(F.sum("quantity").alias("quantity"))
        self._write_batches(sold, "sold", batch_ids)
        self._write_taken(first_batch, batch_ids)
        self._write_batches(decided.where(F.col("reason").isNotNull()).select(
            "batch_id", "sale_id", "received_at", "payment_method", "customer_id", "employee_id", "reason"),
            "rejected", batch_ids)
        lines.unpersist()
        decided.unpersist()

    def _taken_before(self, batch_id: int) -> DataFrame | None:
        """Units taken per product by all batches before `batch_id`: the
        newest cumulative snapshot written before it (one read, however
        long the stream has run)."""
        taken = self._read("taken")
        if taken is None:
            return None
        latest = taken.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if latest is None:
            return None
        return taken.where(F.col("batch_id") == latest).select("product_id", "quantity")

    def _write_taken(self, first_batch: int, batch_ids: list[int]) -> None:
        """Cumulative units taken per product after each rewritten batch."""
        sold = self._read("sold")
        running = self._taken_before(first_batch)
        for k in batch_ids:
            parts = [sold.where(F.col("batch_id") == k).select("product_id", "quantity")]
            if running is not None:
                parts.append(running)
            total = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            total.groupBy("product_id").agg(F.sum("quantity").alias("quantity")).write.mode("overwrite").parquet(
                f"{self.state}/taken/batch_id={k}")
            running = self.spark.read.parquet(f"{self.state}/taken/batch_id={k}")

    def _stock_before(self, first_batch: int) -> DataFrame:
        """Products with the stock left by the batches before `first_batch`."""
        products = self.t.products
        taken = self._taken_before(first_batch)
        if taken is None:
            return products
        return (products.join(taken.withColumnRenamed("quantity", "_taken"), "product_id", "left")
                .withColumn("stock_quantity", F.col("stock_quantity") - F.coalesce("_taken", F.lit(0)))
                .drop("_taken"))

    def report(self) -> DataFrame:
        """One row per distinct sale_id: status, reason, total_amount."""
        verdicts = self._read("verdicts")
        if verdicts is None:
            return self.spark.createDataFrame(
                [], "sale_id bigint, status string, reason string, total_amount decimal(38,2)")
        per_id = verdicts.groupBy("sale_id").agg(F.max("reason").alias("reason"), F.max("_total").alias("_total"))
        return per_id.select("sale_id", *_verdict(F.col("reason"), F.col("_total")))

    def closing_products(self) -> DataFrame:
        """Products with stock reduced by every accepted request so far."""
        taken = self._taken_before(1 << 62)
        if taken is None:
            return self.t.products
        return (self.t.products.join(taken.withColumnRenamed("quantity", "_taken"), "product_id", "left")
                .withColumn("stock_quantity",
                            (F.col("stock_quantity") - F.coalesce("_taken", F.lit(0))).cast("int"))
                .select(*self.t.products.columns))


def start_post_sales_stream(posting: SalePosting, source_dir: str, checkpoint: str,
                            file_filter: str = "*.parquet", files_per_batch: int | None = None,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start posting the request files arriving in `source_dir` (or one such file)."""
    spark = posting.spark
    reader = spark.readStream.schema(SALE_REQUESTS).option("pathGlobFilter", file_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_pattern(source_dir)).select(
        *REQUEST_COLUMNS, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"), F.col("_metadata.row_index").alias("_row"))
    writer = stream.writeStream.foreachBatch(posting.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()

