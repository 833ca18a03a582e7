"""Backtests: would lists made from earlier months have met what users liked next?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolab.functions.codes import genre_list
from recolab.models.segments import assign_segments, fit_segments
from recolab.operators.features import encode_cold_users, user_features
from recolab.operators.interactions import label_interactions
from recolab.plans.explicit import HIGH_RATING, genre_fallback_lists, recommend_cold
from recolab.plans.sqlparts import REVIEWS, posted_date_sql
from recolab.session import freeze, fresh_dir
from recolab.sources.tables import read_table, reviews_table

#: People who signed up from this time on (2003-01-01 UTC) are the newcomers of the cold-start backtest.
NEWCOMERS_FROM = 1_041_379_200


def dated_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, item_id, month``: each user's liked games, in the month of the first like that has a date."""
    likes = label_interactions(reviews_table(spark, data_dir)).where(F.col("posted_date").isNotNull())
    return likes.groupBy("user_id", "item_id").agg(F.trunc(F.min("posted_date"), "month").alias("month"))


def order_as_of(likes: DataFrame, months: list) -> DataFrame:
    """``month, item_id, place``: items by their likes before each month (ties by id), for the given months.

    Running counts of an item stand from the month after a like up to that of the
    next one, so later months never change a row.
    """
    monthly = likes.groupBy("item_id", "month").agg(F.count(F.lit(1)).alias("new"))
    by_item = Window.partitionBy("item_id").orderBy("month")
    running = monthly.select("item_id", "month", F.sum("new").over(by_item).alias("likes"), F.lead("month").over(by_item).alias("until"))
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: (m > F.col("month")) & (F.col("until").isNull() | (m <= F.col("until"))))
    standing = running.select(F.explode(later).alias("month"), "item_id", "likes")
    return standing.select("month", "item_id", F.row_number().over(Window.partitionBy("month").orderBy(F.col("likes").desc(), "item_id")).alias("place"))


def list_depths(likes: DataFrame, order: DataFrame, n: int) -> DataFrame:
    """``user_id, month, depth``: down to which place of the month's order a user's list of ``n`` unseen items reaches.

    Without earlier likes the list ends at place ``n``; each item liked earlier that
    stands before its end moves the end by one.
    """
    active = likes.select("user_id", "month").distinct()
    earlier = active.join(likes.select("user_id", "item_id", F.col("month").alias("liked")), "user_id").where("liked < month")
    placed = earlier.join(order, ["month", "item_id"]).select("user_id", "month", "place")
    before = F.row_number().over(Window.partitionBy("user_id", "month").orderBy("place"))
    inside = placed.withColumn("unseen_before", F.col("place") - before).where(F.col("unseen_before") < n)
    moved = inside.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("moved"))
    return active.join(moved, ["user_id", "month"], "left").select("user_id", "month", (F.coalesce("moved", F.lit(0)) + n).alias("depth"))


def backtest_popularity_lists(likes: DataFrame, n: int = 10) -> DataFrame:
    """``month, users, likes, hits, hit_rate, recall`` of popularity lists, for each month with likes but the first.

    ``likes`` holds one row per user and item with its ``month``.  A like is a hit if
    the item is among the ``n`` most liked of earlier months that its user had not liked yet.
    """
    likes = freeze(likes)
    months = [r["month"] for r in likes.select("month").distinct().orderBy("month").collect()]
    order = freeze(order_as_of(likes, months)) if months else likes.select("month", "item_id", F.lit(0).alias("place")).limit(0)
    judged = likes.join(order, ["month", "item_id"], "left").join(list_depths(likes, order, n), ["user_id", "month"])
    per_user = judged.groupBy("month", "user_id").agg(F.count(F.lit(1)).alias("likes"), F.count_if(F.col("place") <= F.col("depth")).alias("hits"))
    found = per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("hits").alias("hits"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"), (F.sum("hits") / F.sum("likes")).alias("recall"),
    )
    return found.where(F.col("month") > F.lit(months[0])) if months else found


def backtest_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how well ten-game popularity lists of earlier months met users' next likes."""
    return backtest_popularity_lists(dated_likes(spark, data_dir))


BACKTEST_POPULARITY_SQL = (
    "WITH " + REVIEWS + ",\nlikes AS (SELECT user_id, item_id, CAST(date_trunc('month', min(d)) AS DATE) AS month FROM "
    "(SELECT user_id, item_id, " + posted_date_sql("posted") + " AS d FROM reviews WHERE recommend AND user_id IS NOT NULL AND item_id IS NOT NULL) WHERE d IS NOT NULL GROUP BY ALL),\n"
    "active AS (SELECT DISTINCT user_id, month FROM likes WHERE month > (SELECT min(month) FROM likes)),\n"
    "pop AS (SELECT m.month, l.item_id, count(*) AS n FROM (SELECT DISTINCT month FROM active) m JOIN likes l ON l.month < m.month GROUP BY ALL),\n"
    "lists AS (SELECT * FROM (SELECT a.user_id, a.month, p.item_id, row_number() OVER (PARTITION BY a.user_id, a.month ORDER BY p.n DESC, p.item_id) AS rank "
    "FROM active a JOIN pop p ON p.month = a.month WHERE NOT EXISTS (SELECT 1 FROM likes s WHERE s.user_id = a.user_id AND s.item_id = p.item_id AND s.month < a.month)) WHERE rank <= 10),\n"
    "per_user AS (SELECT l.month, l.user_id, count(*) AS likes, count(t.item_id) AS hits FROM likes l JOIN active a ON a.user_id = l.user_id AND a.month = l.month "
    "LEFT JOIN lists t ON t.user_id = l.user_id AND t.month = l.month AND t.item_id = l.item_id GROUP BY ALL)\n"
    "SELECT month, count(*) AS users, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(hits) AS BIGINT) AS hits, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate, "
    "sum(hits) / sum(likes) AS recall FROM per_user GROUP BY month"
)


# ---------------------------------------------------------------- lists at sign-up

def backtest_new_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, since: int = NEWCOMERS_FROM, n: int = 10) -> DataFrame:
    """Would the ten films offered at sign-up have met what newcomers later liked, by segment, liked genres or popularity?

    Lists are made from ratings before ``since`` by people who had signed up by then,
    so newcomers' own ratings never change them.  One row per newcomer who liked a
    film, with the likes among each of the three lists.  Newcomers without an age, occupation or known gender get the
    genre list for their segment's.  Writes ``report`` under ``out_dir``: hit rate and precision of each method.
    """
    out = out_dir or fresh_dir(spark, "backtest_new_users")
    movies = read_table(spark, data_dir, "movies")
    films = freeze(movies.select(F.explode(genre_list("genres")).alias("genre")).distinct())
    present = [r["genre"] for r in films.collect()]
    # Genres that no film has say nothing about a newcomer.
    liked = F.array_sort(F.array_intersect(F.coalesce("liked_genres", F.array().cast("array<string>")), F.array(*[F.lit(g) for g in present]).cast("array<string>")))
    signups = read_table(spark, data_dir, "signups").where(F.col("signed_up_at") >= since)
    newcomers = freeze(signups.select(F.col("user_id").alias("profile_id"), "age_code", "gender", "occupation_code", liked.alias("liked_genres")))
    ids = newcomers.select(F.col("profile_id").alias("user_id"))
    ratings = read_table(spark, data_dir, "ratings").where(F.col("rating").between(1, 5)).join(movies.select("item_id"), "item_id", "left_semi")
    known = freeze(ratings.where(F.col("rated_at") < since).join(ids, "user_id", "left_anti"))
    likes = freeze(ratings.where(F.col("rating") >= HIGH_RATING).join(ids, "user_id", "left_semi").select("user_id", "item_id").distinct())

    popular = known.where(F.col("rating") >= HIGH_RATING).groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "item_id").limit(n)
    by_genre = genre_fallback_lists(known, movies, newcomers.select("liked_genres").distinct(), n=n)
    by_genre = newcomers.join(by_genre, "liked_genres").select("profile_id", "item_id")
    viewers = read_table(spark, data_dir, "viewers").join(known.select("user_id").distinct(), "user_id", "left_semi")
    features, scaler = user_features(viewers, known, movies)
    centroids, _ = fit_segments(features)
    profiles = freeze(encode_cold_users(newcomers, scaler))
    served = recommend_cold(profiles, centroids, known, assign_segments(features, centroids), movies, n=n).select("profile_id", "item_id")
    unplaced = profiles.where(~F.col("known")).select("profile_id")
    lists = {
        "popular_hits": likes.join(popular, "item_id", "left_semi"),
        "genre_hits": likes.join(by_genre.withColumnRenamed("profile_id", "user_id"), ["user_id", "item_id"], "left_semi"),
        "segment_hits": likes.join(served.unionByName(by_genre.join(unplaced, "profile_id", "left_semi")).withColumnRenamed("profile_id", "user_id"), ["user_id", "item_id"], "left_semi"),
    }
    found = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("likes"))
    for name, hits in lists.items():
        found = found.join(hits.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    found = freeze(found.fillna(0, list(lists)).select("user_id", "likes", *lists))
    report = [found.agg(F.lit(name).alias("method"), F.avg((F.col(name) > 0).cast("double")).alias("hit_rate"), (F.avg(name) / n).alias("precision")) for name in lists]
    report[0].unionByName(report[1]).unionByName(report[2]).write.mode("errorifexists").parquet(f"{out}/report")
    return found


# What does not depend on fitted segments.
NEW_USER_HITS_SQL = f"""
WITH newcomers AS (SELECT user_id, list_intersect(coalesce(liked_genres, []), (SELECT list(g) FROM (SELECT DISTINCT unnest(string_split(genres, '|')) AS g FROM movies))) AS liked
  FROM signups WHERE signed_up_at >= {NEWCOMERS_FROM}),
valid AS (SELECT r.* FROM ratings r JOIN movies USING (item_id) WHERE rating BETWEEN 1 AND 5),
known AS (SELECT * FROM valid WHERE rated_at < {NEWCOMERS_FROM} AND user_id NOT IN (SELECT user_id FROM newcomers)),
likes AS (SELECT DISTINCT user_id, item_id FROM valid WHERE rating >= 4 AND user_id IN (SELECT user_id FROM newcomers)),
popular AS (SELECT item_id FROM known WHERE rating >= 4 GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 10),
stats AS (SELECT item_id, avg(rating) AS mean, count(*) AS n FROM known GROUP BY item_id HAVING count(*) >= 5),
by_genre AS (SELECT user_id, item_id FROM (SELECT user_id, s.item_id, row_number() OVER (PARTITION BY user_id ORDER BY mean DESC, n DESC, s.item_id) AS k
  FROM newcomers c, stats s JOIN movies m ON m.item_id = s.item_id WHERE len(liked) = 0 OR list_has_any(liked, string_split(genres, '|'))) WHERE k <= 10)
SELECT user_id, count(*) AS likes, count(*) FILTER (WHERE item_id IN (SELECT item_id FROM popular)) AS popular_hits,
  count(*) FILTER (WHERE (user_id, item_id) IN (SELECT (user_id, item_id) FROM by_genre)) AS genre_hits FROM likes GROUP BY user_id
"""
