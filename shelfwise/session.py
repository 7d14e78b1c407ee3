"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings every job of the library relies on. Adaptive execution re-plans
# joins and coalesces shuffle partitions from runtime sizes and splits skewed
# join partitions; timestamps are stored without a zone, so the session zone
# only matters for display and is pinned to UTC. Streaming state (every
# sale_id seen by the daily-sales stream) lives in RocksDB on local disk,
# backed by the checkpoint, instead of on the executors' heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the library's settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage or keep state between runs write below it, so the
    files survive the loss of any executor. On a cluster it must be set;
    only a local session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        # A single-machine session (tests, a laptop) has no shared storage to
        # name; a fresh folder of its own serves, and is set on the session.
        root = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/shelfwise/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(jobs: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from several driver threads at once.

    Spark schedules jobs submitted from different threads side by side, so
    a run made of many small, independent writes (one per table or report)
    keeps the cluster busy instead of waiting for each job in turn.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
