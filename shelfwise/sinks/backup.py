"""Backups that store only what changed, and tables restored as they stood at any of them.

A table is looked at in parts of neighbouring ids. Each backup keeps a manifest with a content hash per part, so
unchanged parts are recognised without comparing rows. In changed parts, rows are compared with those held
so far, and the backup stores each row that came or went with the number of its copies. Earlier backups are never altered.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids per part. Narrow parts compare fewer rows after a change, wide ones keep the manifest small.
PART_IDS = 1 << 14


class TableBackups:
    """Backups of one table below `root` (shared storage), numbered from 1.

    `key` is a whole-number column whose neighbours tend to change together; it may be null or repeated. The columns
    must be of types that can be grouped, and stay the same from backup to backup.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, part_ids: int = PART_IDS):
        self.spark, self.root, self.key, self.part_ids = spark, root.rstrip("/"), key, part_ids

    def _part(self):
        return F.coalesce(F.expr(f"`{self.key}` div {self.part_ids}"), F.lit(-1)).alias("_part")

    def manifest(self, table: DataFrame) -> DataFrame:
        """Rows and content hash of each part; the order of rows does not matter, their copies do."""
        # A hash passes over nulls, so it is also told where they are.
        row = [F.col(f"`{c}`") for c in table.columns] + [F.col(f"`{c}`").isNull() for c in table.columns]
        return table.groupBy(self._part()).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*row).cast("decimal(38,0)")).alias("content"))

    def _stored(self, name: str, upto: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("_backup") <= upto)
        except AnalysisException:
            return None

    def _manifest(self, number: int) -> DataFrame:
        return self._stored("manifest", number).where((F.col("_backup") == number) & F.col("_part").isNotNull()).select("_part", "rows", "content")

    def last(self) -> int:
        """Number of the last complete backup; 0 if there is none."""
        manifests = self._stored("manifest", 1 << 31)
        return 0 if manifests is None else manifests.agg(F.max("_backup")).first()[0] or 0

    def take(self, table: DataFrame, number: int | None = None) -> int:
        """Store backup `number` (the next one by default) and return how many rows it stored anew.

        A backup that was cut short has no manifest, and taking it again replaces it.
        """
        number = number or self.last() + 1
        folder = f"_backup={number}"
        now, columns = self.manifest(table), table.columns
        if number > 1:
            before = self._manifest(number - 1).withColumnsRenamed({"rows": "_rows", "content": "_content"})
            same = F.col("rows").eqNullSafe(F.col("_rows")) & F.col("content").eqNullSafe(F.col("_content"))
            changed = now.join(before, "_part", "full").where(~same).select("_part")
            # Stored first: the parts to read follow from one look at the table.
            changed.write.mode("overwrite").parquet(f"{self.root}/changed/{folder}")
            changed = self.spark.read.parquet(f"{self.root}/changed/{folder}")
            held = self._stored("rows", number - 1).join(changed, "_part", "left_semi").select(*columns, "_part", (-F.col("_copies")).alias("_copies"))
            rows = table.select(*columns, self._part(), F.lit(1).cast("long").alias("_copies")).join(changed, "_part", "left_semi").unionByName(held)
        else:
            rows = table.select(*columns, self._part(), F.lit(1).cast("long").alias("_copies"))
        difference = rows.groupBy(*columns, "_part").agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
        difference.write.mode("overwrite").parquet(f"{self.root}/rows/{folder}")
        # The manifest of an empty table has no part, but must still say that the backup is complete.
        complete = self.spark.range(1).select(F.lit(None).cast("long").alias("_part"), F.lit(0).cast("long").alias("rows"),
                                              F.lit(None).cast("decimal(38,0)").alias("content"))
        now.unionByName(complete).write.mode("overwrite").parquet(f"{self.root}/manifest/{folder}")
        return self.spark.read.parquet(f"{self.root}/rows/{folder}").agg(F.sum(F.greatest("_copies", F.lit(0)))).first()[0] or 0

    def restore(self, number: int) -> DataFrame:
        """The table as it stood at backup `number`, repeated rows included."""
        stored = self._stored("rows", number)
        if not 1 <= number <= self.last():
            raise ValueError(f"there is no backup {number} below {self.root}")
        columns = [c for c in stored.columns if c not in ("_part", "_copies", "_backup")]
        held = stored.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
        return held.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*columns)

    def verify(self, number: int) -> bool:
        """Whether what `restore` gives has the content that the table had when the backup was taken."""
        taken, restored = self._manifest(number), self.manifest(self.restore(number))
        return restored.exceptAll(taken).isEmpty() and taken.exceptAll(restored).isEmpty()
