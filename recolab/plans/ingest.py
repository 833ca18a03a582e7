"""Ingest jobs: raw feeds and tables to clean Parquet tables, with rejects kept aside.

Each public function takes ``(spark, data_dir)``; jobs that write put their
tables in a fresh folder under the session's shared checkpoint folder (or an
``out_dir`` given by the caller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions import codes
from recolab.functions import text as T
from recolab.session import fresh_dir, work_root
from recolab.sources.cache import parquet_cache as _cache
from recolab.sources.jsonlines import decode_json_lines, decode_with_literals
from recolab.sources.tables import flatten_ownership, flatten_reviews, read_table

BUNDLE_FIELDS = [
    "bundle_id", "bundle_name", "bundle_price", "bundle_final_price", "bundle_discount", "bundle_url", "items", "on_sale",
]
BUNDLE_SCHEMA = ", ".join(f"{f} string" for f in BUNDLE_FIELDS)

RATINGS_SCHEMA = "user_id long, item_id long, rating int, rated_at long"
VIEWERS_SCHEMA = "user_id long, gender string, age_code int, occupation_code int, zip_code string"
MOVIES_SCHEMA = "item_id long, title string, genres string"


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- bundle feed

def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-blank bundle line: is it a JSON object, and its bundle_id."""
    decoded = decode_json_lines(read_table(spark, data_dir, "bundle_lines"), BUNDLE_SCHEMA)
    return decoded.select("line_no", "ok", F.col("record.bundle_id").alias("bundle_id"))


READ_JSON_LINES_SQL = (
    "SELECT line_no, ok, json_extract_string(CASE WHEN ok THEN line ELSE '{}' END, '$.bundle_id') AS bundle_id FROM ("
    "SELECT line_no, line, json_type(CASE WHEN json_valid(line) THEN line ELSE '1' END) = 'OBJECT' AS ok FROM bundle_lines "
    "WHERE regexp_replace(line, '\\s', '', 'g') <> '')"
)


def recover_literal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-blank bundle line: decoded as JSON, as a Python literal, or rejected."""
    decoded = decode_with_literals(read_table(spark, data_dir, "bundle_lines"), BUNDLE_SCHEMA)
    return decoded.select(
        "line_no", "how", F.col("record.bundle_id").alias("bundle_id"), F.col("record.bundle_name").alias("bundle_name"),
        F.json_array_length(F.col("record.items")).cast("long").alias("n_items"),
    )


def serialize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded bundle records with only scalar columns: nested items as compact JSON text."""
    decoded = decode_with_literals(read_table(spark, data_dir, "bundle_lines"), BUNDLE_SCHEMA).where("ok")
    return decoded.select(
        "line_no", *[F.col(f"record.{f}").alias(f) for f in ("bundle_id", "bundle_name", "bundle_discount", "on_sale")],
        F.col("record.items").alias("items_json"),
    )


BUNDLE_ITEM_SCHEMA = "array<struct<item_id:string, item_name:string, genre:string, discounted_price:string, item_url:string>>"


def bundle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each decoded bundle, in list order, with its discounted price as a number.

    Lines are decoded as JSON or Python literals (rejects skipped); the item
    list is read from its JSON text with ``from_json`` and exploded map-side.
    """
    decoded = decode_with_literals(read_table(spark, data_dir, "bundle_lines"), BUNDLE_SCHEMA).where("ok")
    items = decoded.select(
        "line_no", F.col("record.bundle_id").alias("bundle_id"),
        F.posexplode(F.from_json(F.col("record.items"), BUNDLE_ITEM_SCHEMA)).alias("position", "item"),
    )
    return items.select(
        "line_no", "bundle_id", F.col("position").cast("int"), "item.item_id", "item.item_name", "item.genre",
        F.col("item.discounted_price").alias("discounted_price_text"), T.price_numeric("item.discounted_price").alias("discounted_price"),
    )


def ingest_bundle_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole bundle ingest: decode, quarantine rejects with their line number, write bundles and counts."""
    out = out_dir or fresh_dir(spark, "bundle_feed")
    decoded = decode_with_literals(read_table(spark, data_dir, "bundle_lines"), BUNDLE_SCHEMA).cache()
    bundles = decoded.where("ok").select("line_no", *[F.col(f"record.{f}").alias(f) for f in BUNDLE_FIELDS if f != "on_sale"])
    bundles.write.mode("errorifexists").parquet(f"{out}/bundles")
    decoded.where(~F.col("ok")).select("line_no", "line").write.mode("errorifexists").parquet(f"{out}/quarantine")
    decoded.groupBy("how").agg(F.count(F.lit(1)).alias("lines")).write.mode("errorifexists").parquet(f"{out}/report")
    decoded.unpersist()
    return spark.read.parquet(f"{out}/bundles")


# ---------------------------------------------------------------- review logs and catalogue

def read_open_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with every field kept, the id as text (mixed scalar columns are text already)."""
    games = read_table(spark, data_dir, "games")
    return games.withColumn("id", F.col("id").cast("string"))


def parquet_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened review table, built once and then read from its Parquet copy while the source is unchanged."""
    src = _table_path(data_dir, "user_reviews")
    return _cache(
        spark, "reviews", [src], lambda: flatten_reviews(spark.read.parquet(src)), f"{work_root(spark)}/cache",
    )


def preview_source(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Flattened rows of only the first ``n`` source records (the limit applies before flattening)."""
    return flatten_reviews(read_table(spark, data_dir, "user_reviews").limit(n))


def ingest_review_logs(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """Whole implicit ingest: flattened reviews and ownership and the priced catalogue, each cached as Parquet."""
    root = cache_root or f"{work_root(spark)}/cache"
    reviews_src, library_src, games_src = (_table_path(data_dir, t) for t in ("user_reviews", "user_library", "games"))
    reviews = _cache(spark, "reviews", [reviews_src], lambda: flatten_reviews(spark.read.parquet(reviews_src)), root)
    _cache(spark, "ownership", [library_src], lambda: flatten_ownership(spark.read.parquet(library_src)), root)
    _cache(
        spark, "catalogue", [games_src],
        lambda: spark.read.parquet(games_src).withColumn("price_numeric", T.price_numeric("price")), root,
    )
    return reviews


def ingest_explicit_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole explicit ingest: typed reads, validation with reasons, decoded codes, one enriched rating table."""
    out = out_dir or fresh_dir(spark, "explicit_ratings")
    ratings = spark.read.schema(RATINGS_SCHEMA).parquet(_table_path(data_dir, "ratings"))
    viewers = spark.read.schema(VIEWERS_SCHEMA).parquet(_table_path(data_dir, "viewers"))
    movies = spark.read.schema(MOVIES_SCHEMA).parquet(_table_path(data_dir, "movies"))
    tagged = (
        ratings.join(viewers.withColumn("_u", F.lit(True)), "user_id", "left")
        .join(movies.withColumn("_m", F.lit(True)), "item_id", "left")
    )
    reason = (
        F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), F.lit("rating outside 1-5"))
        .when(F.col("_u").isNull(), F.lit("unknown user"))
        .when(F.col("_m").isNull(), F.lit("unknown film"))
    )
    tagged = tagged.withColumn("reason", reason).cache()
    kept = tagged.where(F.col("reason").isNull()).select(
        "user_id", "item_id", F.col("rating").cast("double").alias("rating"), "rated_at", "gender", "age_code",
        codes.age_label("age_code").alias("age_label"), "occupation_code", codes.occupation_label("occupation_code").alias("occupation_label"),
        "zip_code", "title", "genres",
    )
    kept.write.mode("errorifexists").parquet(f"{out}/ratings")
    tagged.where(F.col("reason").isNotNull()).select("user_id", "item_id", "rating", "rated_at", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{out}/rejects")
    outcomes = tagged.groupBy(F.coalesce("reason", F.lit("kept")).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    read = tagged.agg(F.lit("read").alias("outcome"), F.count(F.lit(1)).alias("rows"))
    read.unionByName(outcomes).write.mode("errorifexists").parquet(f"{out}/report")
    tagged.unpersist()
    return spark.read.parquet(f"{out}/ratings")


def _case_sql(col: str, mapping: dict) -> str:
    return "(CASE " + col + " " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items()) + " END)"


INGEST_EXPLICIT_RATINGS_SQL = (
    "SELECT r.user_id, r.item_id, CAST(r.rating AS DOUBLE) AS rating, r.rated_at, v.gender, v.age_code, "
    + _case_sql("v.age_code", codes.AGE_LABELS) + " AS age_label, v.occupation_code, "
    + _case_sql("v.occupation_code", dict(enumerate(codes.OCCUPATION_LABELS))) + " AS occupation_label, v.zip_code, m.title, m.genres "
    "FROM ratings r JOIN viewers v ON r.user_id = v.user_id JOIN movies m ON r.item_id = m.item_id WHERE r.rating BETWEEN 1 AND 5"
)

INGEST_REVIEW_LOGS_SQL = (
    "SELECT user_id, r.item_id AS item_id, r.recommend AS recommend, coalesce(r.review, '') AS review, coalesce(r.posted, '') AS posted, "
    "coalesce(r.helpful, '') AS helpful, coalesce(r.funny, '') AS funny FROM (SELECT user_id, UNNEST(reviews) AS r FROM user_reviews)"
)

READ_OPEN_RECORDS_SQL = "SELECT * FROM games"
