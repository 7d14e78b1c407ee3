"""Daily receipt counts and revenue kept up to date from the receipt feed.

A Structured Streaming query: receipts are de-duplicated on sale_id by the
streaming state store (a re-delivered receipt is counted once whenever it
arrives), then counted and summed per calendar day of sale_time. No
watermark is set, because a receipt may arrive any number of days late and
must still update its own day; the de-duplication state therefore keeps
every sale_id seen (on disk, in the checkpoint), while the aggregation
state holds one row per day. Each micro-batch rewrites the complete daily
table, which is small (one row per day) and makes a replayed batch
harmless. Progress and state live in the checkpoint folder, so a restarted
query neither loses nor double-counts receipts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.schemas import POS_SALES
from shelfwise.sources.tables import stream_pattern


def daily_sales_from_stream(receipts: DataFrame) -> DataFrame:
    """The streaming plan: once per sale_id, then per day."""
    return (
        receipts.dropDuplicates(["sale_id"])
        .groupBy(F.to_date("sale_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("total_sales"), F.sum("total_amount").alias("total_revenue"))
        .select("date", "total_sales", F.col("total_revenue").cast("decimal(38,2)"))
    )


DAILY_SCHEMA = "date date, total_sales bigint, total_revenue decimal(38,2)"


def read_daily_sales(spark: SparkSession, output_path: str) -> DataFrame:
    """The daily table the query keeps; empty before its first receipt."""
    try:
        return spark.read.parquet(output_path)
    except AnalysisException:
        return spark.createDataFrame([], DAILY_SCHEMA)


def start_daily_sales_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                             file_filter: str = "*.parquet", files_per_batch: int | None = None,
                             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the query over Parquet receipt files arriving in `source_dir` (or one such file).

    `output_path` receives the complete daily table after every batch;
    `checkpoint` holds progress and state (use a folder on shared storage).
    With `available_now` the query processes what is there and stops;
    otherwise it runs on `processing_time` triggers.
    """
    reader = spark.readStream.schema(POS_SALES).option("pathGlobFilter", file_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    plan = daily_sales_from_stream(reader.parquet(stream_pattern(source_dir)))

    def write_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (plan.writeStream.outputMode("complete").foreachBatch(write_table)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
