"""Cleaning jobs: flattened logs, parsed dates and prices, catalogue tokens, decoded codes.

Each public function takes ``(spark, data_dir)``; the ``*_SQL`` constants are
DuckDB statements of the same results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions import codes
from recolab.functions import text as T
from recolab.functions.tokens import LIST_COLUMNS, clean_list_columns, merged_tokens
from recolab.plans.sqlparts import (
    OWNERSHIP, REVIEWS, helpful_votes_sql, posted_date_sql, price_numeric_sql, release_year_sql, strip_sql, text_length_sql,
)
from recolab.session import fresh_dir
from recolab.sources.tables import flatten_reviews as _flatten_reviews
from recolab.sources.tables import ownership_table, read_table, reviews_table


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per nested review with its user; null text fields become ''."""
    return reviews_table(spark, data_dir)


FLATTEN_REVIEWS_SQL = (
    "WITH " + REVIEWS + "\nSELECT user_id, item_id, recommend, coalesce(review, '') AS review, coalesce(posted, '') AS posted, "
    "coalesce(helpful, '') AS helpful, coalesce(funny, '') AS funny FROM reviews"
)


def flatten_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per owned game with its user and both playtimes."""
    return ownership_table(spark, data_dir)


FLATTEN_OWNERSHIP_SQL = "WITH " + OWNERSHIP + "\nSELECT * FROM ownership"


def clean_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Posted Month D, YYYY.' -> posted_date per review; no year -> null."""
    raw = _flatten_reviews(read_table(spark, data_dir, "user_reviews"), keep_nulls=True)
    return raw.select("user_id", "item_id", "posted", T.posted_date("posted").alias("posted_date"))


CLEAN_POSTED_DATE_SQL = "WITH " + REVIEWS + "\nSELECT user_id, item_id, posted, " + posted_date_sql("posted") + " AS posted_date FROM reviews"


def review_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """helpful_votes (first digit run), review_len (code points) and has_text per review."""
    raw = _flatten_reviews(read_table(spark, data_dir, "user_reviews"), keep_nulls=True)
    return raw.select(
        "user_id",
        "item_id",
        T.first_digit_run("helpful").alias("helpful_votes"),
        T.text_length("review").alias("review_len"),
        T.has_text("review").alias("has_text"),
    )


REVIEW_TEXT_FEATURES_SQL = (
    "WITH " + REVIEWS + "\nSELECT user_id, item_id, " + helpful_votes_sql("helpful") + " AS helpful_votes, "
    + text_length_sql("review") + " AS review_len, coalesce(" + strip_sql("review") + " <> '', false) AS has_text FROM reviews"
)


def playtime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1+minutes), log10(minutes+1) and hours per owned game."""
    own = ownership_table(spark, data_dir)
    m = F.col("playtime_forever")
    return own.select(
        "user_id", "item_id", "playtime_forever",
        F.log1p(m).alias("playtime_log1p"), F.log10(m + 1).alias("playtime_log10"), (m / 60.0).alias("hours"),
    )


PLAYTIME_FEATURES_SQL = (
    "WITH " + OWNERSHIP + "\nSELECT user_id, item_id, playtime_forever, ln(1 + playtime_forever) AS playtime_log1p, "
    "log10(playtime_forever + 1) AS playtime_log10, playtime_forever / 60.0 AS hours FROM ownership"
)


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric price (free texts 0, other words null) and the free flag per catalogue row."""
    games = read_table(spark, data_dir, "games")
    p = T.price_numeric("price")
    return games.select("id", "price", p.alias("price_numeric"), T.is_free(p).alias("is_free"))


CLEAN_PRICE_SQL = (
    "SELECT id, price, " + price_numeric_sql("price") + " AS price_numeric, coalesce(" + price_numeric_sql("price")
    + " = 0, false) AS is_free FROM games"
)


def clean_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """genres, tags and specs as proper lists; null -> []."""
    games = read_table(spark, data_dir, "games")
    return clean_list_columns(games.select("id", *LIST_COLUMNS))


CLEAN_LIST_COLUMN_SQL = (
    "SELECT id, coalesce(genres, []::VARCHAR[]) AS genres, coalesce(tags, []::VARCHAR[]) AS tags, "
    "coalesce(specs, []::VARCHAR[]) AS specs FROM games"
)


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of the free-form release date, null when no known form matches."""
    games = read_table(spark, data_dir, "games")
    return games.select("id", "release_date", T.release_year("release_date").alias("release_year"))


RELEASE_YEAR_SQL = "SELECT id, release_date, CAST(" + release_year_sql("release_date") + " AS INTEGER) AS release_year FROM games"


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """genres + tags + specs, HTML-unescaped, trimmed, empties dropped, first occurrences kept."""
    games = read_table(spark, data_dir, "games")
    return games.select("id", merged_tokens(*LIST_COLUMNS).alias("tokens"))


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and occupation labels per rating user; unknown codes -> null."""
    v = read_table(spark, data_dir, "viewers")
    return v.select(
        "user_id", "gender", "age_code", codes.age_label("age_code").alias("age_label"),
        "occupation_code", codes.occupation_label("occupation_code").alias("occupation_label"), "zip_code",
    )


def _case_sql(col: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {col} {whens} END)"


DECODE_CODES_SQL = (
    "SELECT user_id, gender, age_code, " + _case_sql("age_code", codes.AGE_LABELS) + " AS age_label, occupation_code, "
    + _case_sql("occupation_code", dict(enumerate(codes.OCCUPATION_LABELS))) + " AS occupation_label, zip_code FROM viewers"
)


def genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre list split on '|' and 18 exact-match 0/1 flags per film."""
    movies = read_table(spark, data_dir, "movies")
    gl = codes.genre_list("genres")
    return movies.select("item_id", "title", gl.alias("genre_list"), codes.genre_flags(gl).alias("flags"))


GENRE_FLAGS_SQL = (
    "SELECT item_id, title, string_split(genres, '|') AS genre_list, ["
    + ", ".join(f"CAST(list_contains(string_split(genres, '|'), '{g.replace(chr(39), chr(39) * 2)}') AS INTEGER)" for g in codes.GENRES)
    + "] AS flags FROM movies"
)


def quantile_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive prices clipped at their exact 99th percentile."""
    games = read_table(spark, data_dir, "games")
    priced = games.select("id", T.price_numeric("price").alias("price_numeric")).where(F.col("price_numeric") > 0)
    p99 = priced.agg(F.percentile("price_numeric", 0.99)).first()[0]
    return priced.select(
        "id", "price_numeric", F.lit(p99).cast("double").alias("p99"),
        F.least(F.col("price_numeric"), F.lit(p99).cast("double")).alias("price_capped"),
    )


QUANTILE_CAP_SQL = (
    "WITH p AS (SELECT id, " + price_numeric_sql("price") + " AS price_numeric FROM games), q AS (SELECT * FROM p WHERE price_numeric > 0),\n"
    "c AS (SELECT quantile_cont(price_numeric, 0.99) AS p99 FROM q)\n"
    "SELECT id, price_numeric, p99, least(price_numeric, p99) AS price_capped FROM q, c"
)


def cleaned_reviews(user_reviews: DataFrame) -> DataFrame:
    raw = _flatten_reviews(user_reviews, keep_nulls=True)
    return raw.select(
        "user_id", "item_id", "recommend", T.recommend_label("recommend").alias("label"),
        T.posted_date("posted").alias("posted_date"), T.first_digit_run("helpful").alias("helpful_votes"),
        T.text_length("review").alias("review_len"),
    )


def cleaned_catalogue(games: DataFrame) -> DataFrame:
    p = T.price_numeric("price")
    return games.select(
        "id", "app_name", p.alias("price_numeric"), T.is_free(p).alias("is_free"),
        T.release_year("release_date").alias("release_year"), "early_access",
        merged_tokens(*LIST_COLUMNS).alias("tokens"),
    )


def clean_review_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole review-cleaning job: write the cleaned reviews and report the date parse share.

    Returns the written table, read back.  The report (rows, parsed share,
    first and last date) is written beside it as a one-row table.
    """
    out = out_dir or fresh_dir(spark, "clean_review_table")
    cleaned = cleaned_reviews(read_table(spark, data_dir, "user_reviews"))
    cleaned.write.mode("errorifexists").parquet(f"{out}/reviews")
    written = spark.read.parquet(f"{out}/reviews")
    report = written.agg(
        F.count(F.lit(1)).alias("reviews"),
        (100.0 * F.count("posted_date") / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("parsed_pct"),
        F.min("posted_date").alias("first_date"),
        F.max("posted_date").alias("last_date"),
    )
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return written


CLEAN_REVIEW_TABLE_SQL = (
    "WITH " + REVIEWS + "\nSELECT user_id, item_id, recommend, CAST(recommend AS DOUBLE) AS label, " + posted_date_sql("posted")
    + " AS posted_date, " + helpful_votes_sql("helpful") + " AS helpful_votes, " + text_length_sql("review") + " AS review_len FROM reviews"
)


def clean_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole catalogue-cleaning job: numeric price, free flag, release year, merged tokens; written as Parquet."""
    out = out_dir or fresh_dir(spark, "clean_catalogue")
    cleaned_catalogue(read_table(spark, data_dir, "games")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
