"""Global positions without a single-partition window.

A window with no PARTITION BY moves every row into one task.  Instead, rows are
range-partitioned on the order, numbered locally inside each sorted partition,
and shifted by the sizes of the partitions before them (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recolab.session import freeze, shuffle_partitions


def global_position(df: DataFrame, order: list[Column], out_col: str = "idx", num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order``.

    ``order`` must be a total order for the result to be unique.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    # Freezing pins the partition assignment, so sizes and local positions agree.
    ranged = freeze(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: this window is bounded by the partition count, not the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def global_running_sum(df: DataFrame, order: list[Column], value_col: str, out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the running sum of ``value_col`` in ``order`` (inclusive of the row).

    Each range partition computes its local running sum; a per-partition
    total (one row per partition) supplies the offset.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id())
    ranged = freeze(ranged)
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("_local", F.sum(value_col).over(local))
    totals = ranged.groupBy("_pid").agg(F.sum(value_col).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (
        with_local.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def dense_index(values: DataFrame, col: str, out_col: str = "idx") -> DataFrame:
    """Distinct non-null values of ``col`` -> 0..n-1 in ascending order (text sorts as text)."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return global_position(distinct, [F.col(col).asc()], out_col).select(col, out_col)
