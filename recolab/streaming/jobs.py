"""Structured Streaming jobs: review flattening, running monthly counts and current ratings.

All read Parquet files as a file stream and keep their progress (and, for
the aggregations, the running state) in a checkpoint folder, so a stopped job
restarts where it left off with nothing lost or counted twice.  ``drain``
runs a query with the available-now trigger until the input is consumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions.text import iso_month
from recolab.sources.tables import flatten_reviews


def review_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def start_review_ingest(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Append the flattened reviews of each new batch of source files to ``out_dir`` (exactly once)."""
    flat = flatten_reviews(review_stream(spark, source, schema, files_per_batch))
    return (
        flat.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def start_monthly_volume(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Running count of store reviews per month; every batch writes the full updated table.

    No watermark is set, so rows dated years before their batch still update
    their month.  The state store in ``checkpoint`` carries the counts across
    restarts; each batch's snapshot lands in a folder of its own, ``out_dir/batch=<id>-<attempt>``.
    A batch that was cut short is written again beside what it left.
    """
    rows = review_stream(spark, source, schema, files_per_batch)
    counts = rows.select(iso_month("date").alias("month")).where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id:09d}-{uuid.uuid4().hex[:12]}")

    return (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(publish).trigger(availableNow=True).start()
    )


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete table written by :func:`start_monthly_volume`; no rows before the first one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], "month date, reviews long")
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")]
    batches = sorted(n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{n}/_SUCCESS")))
    return spark.read.parquet(f"{out_dir}/{batches[-1]}") if batches else spark.createDataFrame([], "month date, reviews long")


def valid_rating() -> Column:
    """Whether a row holds a rating from 1 to 5 with its user, film and time."""
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rated_at").isNotNull()
    return known & F.coalesce(F.col("rating").between(1, 5), F.lit(False))


def latest_rating(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, last``: the rating with the latest time of each pair, the highest one if several share it.

    A maximum does not depend on the order of the rows, on repeats, or on how they are
    cut into batches: the latest of several results is the latest of all their rows.
    """
    return ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))


def start_current_ratings(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Keep each user's current rating of each film; every batch appends the pairs that it changed to ``out_dir``.

    The state has one row per pair and lasts across batches and restarts.  There is no
    watermark, so a row may arrive any time late.  A batch that was cut short
    is written again beside what it left, which changes no maximum.  Read the table
    with :func:`current_ratings`.  For more pairs than fit in memory, run the session
    with Spark's RocksDB state store.
    """
    latest = latest_rating(review_stream(spark, source, schema, files_per_batch).where(valid_rating()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out_dir)

    return (
        latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(publish).trigger(availableNow=True).start()
    )


def start_rating_quarantine(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Append every row of the rating stream that holds no valid rating to ``out_dir``, exactly once."""
    rejects = review_stream(spark, source, schema, files_per_batch).where(~valid_rating())
    return (
        rejects.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def current_ratings(changes: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, rated_at`` from the changes that :func:`start_current_ratings` wrote."""
    latest = latest_rating(changes.select("user_id", "item_id", "last.*"))
    return latest.select("user_id", "item_id", "last.rating", "last.rated_at")


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
