"""Reports on how long games are played: per game, in the last two weeks, and in early access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions.text import release_year
from recolab.sources.tables import read_table


def store_hours_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours played per game in the scraped store reviews: mean, median and 90th percentile, with review counts.

    Hours have one decimal, so that the quantiles of a game need one count for each
    of its distinct values, and no list of its reviews.
    """
    quantiles = F.percentile("hours", F.array(F.lit(0.5), F.lit(0.9)))
    by_game = read_table(spark, data_dir, "game_reviews").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("hours").alias("timed_reviews"), F.avg("hours").alias("mean_hours"), quantiles.alias("_q")
    )
    return by_game.select("product_id", "reviews", "timed_reviews", "mean_hours", F.get("_q", F.lit(0)).alias("median_hours"), F.get("_q", F.lit(1)).alias("p90_hours"))


STORE_HOURS_BY_GAME_SQL = (
    "SELECT product_id, count(*) AS reviews, count(hours) AS timed_reviews, avg(hours) AS mean_hours, "
    "quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours FROM game_reviews GROUP BY product_id"
)


def playtime_two_weeks_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of owned games played in the last two weeks, overall and as a distribution over owners."""
    items = read_table(spark, data_dir, "user_library").select("user_id", F.explode("items").alias("i")).where("i.item_id IS NOT NULL")
    games = items.groupBy("user_id", "i.item_id").agg(F.max(F.coalesce(F.col("i.playtime_2weeks"), F.lit(0)) > 0).cast("int").alias("recent"))
    owners = games.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"), F.sum("recent").alias("recent"))
    # Few owners have a share of their own, so the quantiles are taken over counts of equal shares.
    shares = owners.groupBy((F.col("recent") / F.col("owned")).alias("share")).agg(
        F.count(F.lit(1)).alias("owners"), F.sum("owned").alias("owned"), F.sum("recent").alias("recent")
    )
    quantiles = F.percentile("share", F.array(*[F.lit(p) for p in (0.5, 0.75, 0.9, 0.99)]), F.col("owners"))
    total = shares.agg(
        F.coalesce(F.sum("owners"), F.lit(0)).alias("owners"),
        F.coalesce(F.sum("owned"), F.lit(0)).alias("owned"),
        F.coalesce(F.sum("recent"), F.lit(0)).alias("recent"),
        (F.sum("recent") / F.sum("owned")).alias("recent_share"),
        (F.sum(F.when(F.col("share") > 0, F.col("owners")).otherwise(0)) / F.sum("owners")).alias("active_share"),
        (F.sum(F.col("share") * F.col("owners")) / F.sum("owners")).alias("mean_user_share"),
        quantiles.alias("_q"),
        F.max("share").alias("max"),
    )
    named = [F.get("_q", F.lit(i)).alias(name) for i, name in enumerate(("p50", "p75", "p90", "p99"))]
    return total.select("owners", "owned", "recent", "recent_share", "active_share", "mean_user_share", *named, "max")


PLAYTIME_TWO_WEEKS_PROFILE_SQL = (
    "WITH i AS (SELECT user_id, UNNEST(items) AS i FROM user_library),\n"
    "g AS (SELECT user_id, i.item_id AS item_id, max(CASE WHEN i.playtime_2weeks > 0 THEN 1 ELSE 0 END) AS r FROM i WHERE i.item_id IS NOT NULL GROUP BY ALL),\n"
    "u AS (SELECT count(*) AS n, sum(r) AS r, sum(r) / count(*) AS s FROM g GROUP BY user_id)\n"
    "SELECT count(*) AS owners, CAST(sum(n) AS BIGINT) AS owned, CAST(sum(r) AS BIGINT) AS recent, sum(r) / sum(n) AS recent_share, "
    "avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS active_share, avg(s) AS mean_user_share, quantile_cont(s, 0.5) AS p50, "
    "quantile_cont(s, 0.75) AS p75, quantile_cont(s, 0.9) AS p90, quantile_cont(s, 0.99) AS p99, max(s) AS max FROM u"
)


def early_access_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rate and hours of store reviews written in early access against those after release, per release year.

    Reviews of games without a readable release year form a group of their own.
    """
    years = read_table(spark, data_dir, "games").where("id IS NOT NULL").groupBy("id").agg(F.min(release_year("release_date")).alias("release_year"))
    reviews = read_table(spark, data_dir, "store_verdicts").where("early_access IS NOT NULL")
    joined = reviews.join(years, F.col("product_id") == F.col("id"), "left")
    early, released = F.col("early_access"), ~F.col("early_access")

    def of(group, value):
        return F.when(group, value)

    verdict = F.col("recommended").cast("int")
    compared = joined.groupBy("release_year").agg(
        F.count_if(early).alias("early_reviews"),
        F.count_if(released).alias("released_reviews"),
        F.avg(of(early, verdict)).alias("early_rate"),
        F.avg(of(released, verdict)).alias("released_rate"),
        F.percentile(of(early, F.col("hours")), 0.5).alias("early_median_hours"),
        F.percentile(of(released, F.col("hours")), 0.5).alias("released_median_hours"),
    )
    return compared.select(
        "release_year", "early_reviews", "released_reviews", "early_rate", "released_rate",
        (F.col("early_rate") - F.col("released_rate")).alias("rate_gap"), "early_median_hours", "released_median_hours",
    )
