"""Running totals and row numbers within groups of any size.

A window over a whole group puts the group in one task.  Here every group is
spread over as many buckets as the session has shuffle partitions; the totals
of the buckets before give each bucket its start, and the window runs within
one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_bucket(df: DataFrame, column: str) -> Column:
    """Number of the range of ``column`` (a long) that holds a row: ranges
    follow each other and have nearly equal rows, some for each bucket."""
    count = 4 * buckets(df)
    parts = [n / count for n in range(1, count)]
    cuts = df.agg(F.percentile_approx(column, parts, 10 * count)).first()[0]
    if not cuts:
        return F.lit(0)
    held = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))])
    # Binary search for the number of cuts up to the value.
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) <= F.col(column), at + step).otherwise(at)
    )


def running_total(
    rows: DataFrame,
    light: DataFrame,
    group: str,
    order: list[str],
    amount: str,
    name: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before each row of its group.

    ``light`` holds the same rows with the columns ``group``, ``order`` and
    ``amount`` alone and is read to total the buckets; ``rows`` may carry
    texts and is moved once.  Rows are ordered by bucket, then by ``order``,
    whose first column decides the bucket: by its hash, or by ``bucket``, which
    keeps ``order`` throughout if it comes from :func:`range_bucket`.  Groups
    must not be null.
    """
    if bucket is None:
        bucket = F.pmod(F.xxhash64(F.col(order[0])), F.lit(buckets(rows))).cast("int")
    keys = [F.col(group).alias("_group"), bucket.alias("_bucket")]
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        light.groupBy(*keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            F.col("_group").alias("_start_group"),
            F.col("_bucket").alias("_start_bucket"),
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
        )
    )
    inside = (
        Window.partitionBy("_group", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.select("*", *keys)
        .join(
            starts,
            (F.col("_group") == F.col("_start_group")) & (F.col("_bucket") == F.col("_start_bucket")),
        )
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_group", "_bucket", "_start_group", "_start_bucket", "_start")
    )
