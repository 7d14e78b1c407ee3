import os

from shelfwise.operators import sales
from shelfwise.sources.tables import StoreTables
from shelfwise.streaming.daily_sales import start_daily_sales_stream
from tests.conftest import data_path


def _split(spark, folder, parts, target):
    """Cut pos_sales into `parts` files in arrival order (row order)."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(os.path.join(data_path(folder), "pos_sales.parquet")).withColumn(
        "_row", F.col("_metadata.row_index"))
    n = df.count()
    size = n // parts + 1
    for i in range(parts):
        part = df.where((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size)).drop("_row")
        part.coalesce(1).write.parquet(os.path.join(target, f"chunk{i:03d}"))
    return [os.path.join(target, f"chunk{i:03d}") for i in range(parts)]


def test_stream_with_restarts_equals_batch_report(spark, tmp_path):
    chunks = _split(spark, "odd", 4, str(tmp_path / "chunks"))
    source = tmp_path / "feed"
    source.mkdir()
    out, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        # Deliver one more file, then run the query until it is idle and stop:
        # every round is a restart from the checkpoint.
        for f in os.listdir(chunk):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunk, f), source / f"part{i:03d}.parquet")
        q = start_daily_sales_stream(spark, str(source), out, ckpt)
        q.awaitTermination()
    def key(r):
        return (r["date"] is not None, r["date"])

    got = sorted(spark.read.parquet(out).collect(), key=key)
    want = sorted(sales.daily_sales_report(StoreTables.read(spark, data_path("odd"))).collect(), key=key)
    assert got == want


def test_stream_runs_on_the_library_session_settings(spark, tmp_path):
    """The library's default settings (RocksDB state) are valid for the stream."""
    from shelfwise.session import DEFAULT_CONF

    provider = DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"]
    old = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    try:
        out, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
        start_daily_sales_stream(spark, data_path("sf0.01"), out, ckpt, file_filter="pos_sales.parquet").awaitTermination()
        got = {r["date"]: r["total_sales"] for r in spark.read.parquet(out).collect()}
        want = {r["date"]: r["total_sales"] for r in
                sales.daily_sales_report(StoreTables.read(spark, data_path("sf0.01"))).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", old)


def test_stream_reads_a_single_file_and_a_folder_of_that_name(spark, tmp_path):
    file = os.path.join(data_path("odd"), "pos_sales.parquet")
    folder = str(tmp_path / "pos_sales.parquet")
    spark.read.parquet(file).repartition(3).write.parquet(folder)
    results = []
    for i, source in enumerate((file, folder)):
        start_daily_sales_stream(spark, source, str(tmp_path / f"daily{i}"), str(tmp_path / f"ckpt{i}")).awaitTermination()
        results.append({tuple(r) for r in spark.read.parquet(str(tmp_path / f"daily{i}")).collect()})
    assert results[0] == results[1] and results[0]
