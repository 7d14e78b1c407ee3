"""Reading the store tables.

`StoreTables` hands out one DataFrame per table, read lazily with the declared
schema. Reports take a `StoreTables` so that one plan can share the same scans
(Spark reuses identical exchanges inside a plan) and tests can swap in small
hand-built frames with `StoreTables.of(...)`.

Two tables are delivered at least once rather than exactly once: a receipt of
`pos_sales` or a line of `sale_items` may arrive twice as identical rows.
`receipts()` and `lines()` give them once per key. The de-duplication is an
aggregate on the key, so its output is already hash-partitioned by that key and
a later join on `sale_id` does not shuffle the receipts a second time; the
lines are partitioned by sale_id before their own de-duplication for the
same reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.functions.frames import tasks_for
from shelfwise.sources.schemas import PURCHASES, SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table `name` below folder `root` with its declared schema.

    Parquet tables are `<root>/<name>.parquet` (a file or a folder of parts);
    CSV and JSON tables are `<root>/<name>.<fmt>`.
    """
    schema = (SCHEMAS | PURCHASES)[name]
    reader = spark.read.schema(schema)
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Leading and trailing spaces are data here (dirty payment methods,
        # padded names), so CSV must not strip them.
        return reader.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported table format: {fmt}")


def stream_pattern(path: str) -> str:
    """A pattern that only `path` matches.

    A stream accepts a single file only through a pattern, while a pattern serves files and folders alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path


class StoreTables:
    """The store tables as DataFrames, read on first use."""

    def __init__(self, spark: SparkSession | None, root: str | None, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None, deduplicated: bool = False):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.deduplicated = deduplicated
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}
        self._line_tasks: int | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet", deduplicated: bool = False) -> "StoreTables":
        """Tables stored as `<root>/<name>.<fmt>`.

        `deduplicated=True` declares that no row is stored twice (tables
        written by `ingest_store_tables`), so receipts and lines are used as
        they are and reports skip the de-duplication shuffle.
        """
        return cls(spark, root, fmt, deduplicated=deduplicated)

    @classmethod
    def of(cls, **frames: DataFrame) -> "StoreTables":
        """Tables given directly as DataFrames (tests, or tables already in memory)."""
        spark = next(iter(frames.values())).sparkSession if frames else None
        return cls(spark, None, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "StoreTables":
        """A copy with some tables replaced, e.g. by the output of a maintenance job."""
        merged = {name: self.table(name) for name in self._frames}
        merged.update(frames)
        return StoreTables(self.spark, self.root, self.fmt, merged, self.deduplicated)

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def pos_sales(self) -> DataFrame:
        return self.table("pos_sales")

    @property
    def sale_items(self) -> DataFrame:
        return self.table("sale_items")

    @property
    def notifications(self) -> DataFrame:
        return self.table("notifications")

    @property
    def sale_requests(self) -> DataFrame:
        return self.table("sale_requests")

    @property
    def change_requests(self) -> DataFrame:
        return self.table("change_requests")

    @property
    def line_tasks(self) -> int:
        """Into how many tasks the lines are dealt, so that one task's share stays the same as they grow."""
        if self._line_tasks is None:
            self._line_tasks = tasks_for(self.sale_items)
        return self._line_tasks

    def receipts_by_line_tasks(self, where: Column | None = None) -> DataFrame:
        """As `receipts`, dealt like `lines()`, so that a join of both on sale_id moves neither again."""
        kept = self.pos_sales if where is None else self.pos_sales.where(where)
        return kept if self.deduplicated else kept.repartition(self.line_tasks, "sale_id").dropDuplicates(["sale_id"])

    def receipts(self, where: Column | None = None) -> DataFrame:
        """`pos_sales` once per sale_id (re-delivered copies are identical rows).

        Copies meet the same condition, so `where` is applied first: it then reaches
        the Parquet scan, and only the rows that are left are shuffled.
        """
        if where is not None:
            kept = self.pos_sales.where(where)
            return kept if self.deduplicated else kept.dropDuplicates(["sale_id"])
        if "receipts" not in self._derived:
            self._derived["receipts"] = (self.pos_sales if self.deduplicated
                                         else self.pos_sales.dropDuplicates(["sale_id"]))
        return self._derived["receipts"]

    def lines(self) -> DataFrame:
        """`sale_items` once per sale_item_id (re-delivered copies are identical rows).

        The lines are hash-partitioned by sale_id and de-duplicated on
        (sale_id, sale_item_id), which is the same as on sale_item_id since
        copies are identical. That partitioning already satisfies both the
        de-duplication and any later join with `receipts_by_line_tasks()` on
        sale_id, so the largest table is shuffled once instead of twice.

        The de-duplication holds all lines of a task in memory. Sizes in bytes
        say little about their number, as ids compress well, so the number of
        tasks follows from the number of lines.
        """
        if "lines" not in self._derived:
            self._derived["lines"] = (self.sale_items if self.deduplicated
                                      else self.sale_items.repartition(self.line_tasks, "sale_id").dropDuplicates(
                                          ["sale_id", "sale_item_id"]))
        return self._derived["lines"]
