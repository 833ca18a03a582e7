"""Reading the Parquet tables of a data folder, and the flattening of the nested logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_TEXT_FIELDS = ["review", "posted", "helpful", "funny"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flatten_reviews(user_reviews: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """One row per nested review, carrying the record's user_id.

    Records with an empty or null list give no rows; a record repeated whole
    gives its rows again.  ``item_id`` and ``recommend`` are copied (nulls kept).
    Text fields review, posted, helpful and funny become '' when null, unless
    ``keep_nulls`` is set.  ``inline`` runs map-side: no shuffle.
    """
    exploded = user_reviews.select("user_id", F.inline("reviews"))
    text = [
        (F.col(c) if keep_nulls else F.coalesce(F.col(c), F.lit(""))).alias(c) for c in REVIEW_TEXT_FIELDS
    ]
    return exploded.select("user_id", "item_id", "recommend", *text)


def flatten_ownership(user_library: DataFrame) -> DataFrame:
    """One row per owned game with lifetime and two-week playtime in minutes."""
    return user_library.select("user_id", F.inline("items")).select(
        "user_id", "item_id", "item_name", "playtime_forever", "playtime_2weeks"
    )


def reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_reviews(read_table(spark, data_dir, "user_reviews"))


def ownership_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_ownership(read_table(spark, data_dir, "user_library"))
