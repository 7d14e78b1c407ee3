"""DataFrame-level helpers: skew-safe top-N per group, latest-wins per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_TASK = 1 << 18


def tasks_for(df: DataFrame, times: int = 1) -> int:
    """How many tasks `times` as many rows as `df` has need, if each is to hold no more than `ROWS_PER_TASK` in memory.

    Small tables still occupy all cores. Counting the rows of a Parquet table reads no column.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() * times // ROWS_PER_TASK + 1)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """The first `n` rows of each group by `order`, with their 1-based rank.

    A plain `row_number()` window sends a whole group to one task, and one
    group may hold a third of the table. So the rows are first ranked within
    (group, bucket), where the bucket is a hash of `salt_col` (a column unique
    per row); only the best `n` of each bucket survive, and the final ranking
    runs over at most `n * buckets` rows per group. The top `n` of a group are
    always among the top `n` of their buckets, so the result is exact. `order`
    must be a total order (end it with a unique column).
    """
    group = list(group)
    if salt_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_bucket_rank", F.row_number().over(w1)).where(F.col("_bucket_rank") <= n)
        df = df.drop("_bucket_rank")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per `key` holding `value_cols` of the row that is greatest by
    `order_cols` (later columns break ties).

    Written as an aggregate of `max(struct(order..., values...))`, which Spark
    combines map-side, so a key repeated millions of times never gathers its
    rows in one task.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in value_cols]))
    out = df.groupBy(key).agg(packed.alias("_latest"))
    return out.select(key, *[F.col(f"_latest._v_{c}").alias(c) for c in value_cols])


def exclusive_running_sum(df: DataFrame, part: str, order_num: str, tie: str, value: str, width: int,
                          out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same `part` that
    come strictly before this row in (`order_num`, `tie`) order.

    A single window per `part` would sort a whole part in one task, and a
    popular product may hold a third of all rows. Instead rows are cut into
    buckets of `width` units of `order_num` (a non-decreasing number such
    as microseconds): a small window over per-bucket totals gives each
    bucket's offset, and the running sum inside a bucket is a window over
    (part, bucket) only.
    """
    bucketed = df.withColumn("_bucket", F.expr(f"`{order_num}` div {int(width)}"))
    totals = bucketed.groupBy(part, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(part, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(part, "_bucket").orderBy(order_num, tie).rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (running.join(offsets, [part, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_offset", "_inside"))


def fold_in_order(steps: DataFrame, group: Sequence[str], order: str, base: str, added: str) -> DataFrame:
    """One row per `group` with what its steps come to: `base`, the last value that was set (null if
    none), and `added`, the sum of what was added after it. `order` is the place of the last step.

    A step either sets (`base` is not null) or adds. Groups may themselves be folded again into larger
    ones, as long as each holds a contiguous stretch of its larger group's order. So steps of a busy key
    are first folded within short stretches of time, and no task sees more than one stretch.
    """
    last_set = F.max(F.when(F.col(base).isNotNull(), F.col(order))).over(Window.partitionBy(*group))
    kept = steps.withColumn("_last_set", last_set).where(F.col("_last_set").isNull() | (F.col(order) >= F.col("_last_set")))
    return kept.groupBy(*group).agg(F.max(order).alias(order), F.max(base).alias(base), F.sum(added).alias(added))


def join_known(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """`df` left-joined with `other` on `key`, keeping rows without a key out of the shuffle, where all would meet in one task."""
    keyed = df.where(F.col(key).isNotNull()).join(other, key, "left")
    rest = df.where(F.col(key).isNull())
    for field in other.schema.fields:
        if field.name != key:
            rest = rest.withColumn(field.name, F.lit(None).cast(field.dataType))
    return keyed.unionByName(rest)
