"""Streaming jobs over a data folder: each runs its stream to the end of the input and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recolab.plans.profiling import MONTHLY_VOLUME_SQL
from recolab.plans.cleaning import FLATTEN_REVIEWS_SQL
from recolab.session import fresh_dir
from recolab.streaming.jobs import (
    current_ratings,
    drain,
    latest_snapshot,
    start_current_ratings,
    start_monthly_volume,
    start_rating_quarantine,
    start_review_ingest,
)
from recolab.sources.tables import read_table


def _source(data_dir: str, name: str) -> str:
    # A file stream watches a folder or a glob; the glob picks out one table of the folder.
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def stream_review_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream user review records into the flattened review table; restart-safe through its checkpoint."""
    root = run_dir or fresh_dir(spark, "stream_review_ingest")
    schema = read_table(spark, data_dir, "user_reviews").schema
    drain(start_review_ingest(spark, _source(data_dir, "user_reviews"), schema, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_monthly_volume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running monthly counts of store reviews over the scrape stream, late rows included."""
    root = run_dir or fresh_dir(spark, "stream_monthly_volume")
    schema = read_table(spark, data_dir, "game_reviews").schema
    drain(start_monthly_volume(spark, _source(data_dir, "game_reviews"), schema, f"{root}/snapshots", f"{root}/checkpoint"))
    return latest_snapshot(spark, f"{root}/snapshots")


def stream_current_ratings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each user's current rating of each film, kept up to date from the rating stream.

    Late, repeated and revised ratings may come in any order.  Rows without a rating
    from 1 to 5 go to ``quarantine`` in the run's folder.  Calling the job again with the same ``run_dir`` reads
    only what is new.
    """
    root = run_dir or fresh_dir(spark, "stream_current_ratings")
    source, schema = _source(data_dir, "ratings"), read_table(spark, data_dir, "ratings").schema
    running = [
        start_current_ratings(spark, source, schema, f"{root}/changes", f"{root}/checkpoint"),
        start_rating_quarantine(spark, source, schema, f"{root}/quarantine", f"{root}/quarantine-checkpoint"),
    ]
    for query in running:
        drain(query)
    changed = "user_id long, item_id long, last struct<rated_at: long, rating: int>"
    return current_ratings(spark.read.schema(changed).parquet(f"{root}/changes"))


STREAM_CURRENT_RATINGS_SQL = (
    "SELECT user_id, item_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS place "
    "FROM ratings WHERE rating BETWEEN 1 AND 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL) WHERE place = 1"
)
STREAM_REVIEW_INGEST_SQL = FLATTEN_REVIEWS_SQL
STREAM_MONTHLY_VOLUME_SQL = MONTHLY_VOLUME_SQL
