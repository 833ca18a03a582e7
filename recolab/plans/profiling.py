"""Profiling jobs over a data folder: table overviews, quality checks, distributions, correlations.

Each public function takes ``(spark, data_dir)``; the ``*_SQL`` constants are
DuckDB statements of the same results over the raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolab.functions import codes
from recolab.functions import text as T
from recolab.functions.tokens import clean_token_lists
from recolab.operators import profiling as P
from recolab.operators.interactions import max_playtime
from recolab.operators.metrics import t_two_sided_p
from recolab.operators.recommend import attach_titles as _attach_titles
from recolab.plans.sqlparts import (
    OWNERSHIP, REVIEWS, helpful_votes_sql, posted_date_sql, price_numeric_sql, release_year_sql, text_length_sql,
)
from recolab.session import freeze
from recolab.sources.tables import flatten_reviews, ownership_table, read_table, reviews_table

GAMES_COLUMNS = [
    "id", "app_name", "title", "developer", "publisher", "genres", "tags", "specs", "price",
    "discount_price", "release_date", "early_access", "metascore", "sentiment", "url",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_reviews(read_table(spark, data_dir, "user_reviews"), keep_nulls=True)


# ---------------------------------------------------------------- overviews and quality

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct users and items of the flattened reviews, ownership and catalogue."""
    reviews = reviews_table(spark, data_dir)
    own = ownership_table(spark, data_dir)
    games = read_table(spark, data_dir, "games")

    def ov(df: DataFrame, name: str, user: str | None, item: str) -> DataFrame:
        users = F.count_distinct(user) if user else F.lit(None).cast("long")
        return df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("long").alias("columns"),
            users.alias("distinct_users"), F.count_distinct(item).alias("distinct_items"),
        )

    return _union([ov(reviews, "reviews", "user_id", "item_id"), ov(own, "ownership", "user_id", "item_id"), ov(games, "games", None, "id")])


DATASET_OVERVIEW_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + "\n"
    "SELECT 'reviews' AS table_name, count(*) AS rows, CAST(7 AS BIGINT) AS columns, count(DISTINCT user_id) AS distinct_users, count(DISTINCT item_id) AS distinct_items FROM reviews\n"
    "UNION ALL SELECT 'ownership', count(*), 5, count(DISTINCT user_id), count(DISTINCT item_id) FROM ownership\n"
    "UNION ALL SELECT 'games', count(*), 15, NULL, count(DISTINCT id) FROM games"
)


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential integrity, rating domain, repeated pairs and coverage of users, as expected vs actual."""
    r = read_table(spark, data_dir, "ratings")
    v = read_table(spark, data_dir, "viewers")
    m = read_table(spark, data_dir, "movies")
    unknown_users = r.select("user_id").distinct().join(v.select("user_id"), "user_id", "left_anti").count()
    unknown_items = r.select("item_id").distinct().join(m.select("item_id"), "item_id", "left_anti").count()
    stats = r.agg(
        F.count_if(F.col("rating").isNull() | ~F.col("rating").between(1, 5)).alias("bad"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("user_id", "item_id")).alias("pairs"),
        F.count_distinct("user_id").alias("users"),
    ).first()
    n_viewers = v.count()
    rows = [
        ("rating_users_known", 0, unknown_users),
        ("rating_items_known", 0, unknown_items),
        ("rating_in_domain", 0, stats["bad"]),
        ("pairs_unique", 0, stats["rows"] - stats["pairs"]),
        ("every_user_rates", n_viewers, stats["users"]),
    ]
    return spark.createDataFrame([(c, e, a, e == a) for c, e, a in rows], "check string, expected long, actual long, ok boolean")


INTEGRITY_CHECKS_SQL = (
    "WITH c AS (\n"
    "SELECT 'rating_users_known' AS chk, CAST(0 AS BIGINT) AS expected, (SELECT count(DISTINCT user_id) FROM ratings WHERE user_id NOT IN (SELECT user_id FROM viewers)) AS actual\n"
    "UNION ALL SELECT 'rating_items_known', 0, (SELECT count(DISTINCT item_id) FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies))\n"
    "UNION ALL SELECT 'rating_in_domain', 0, (SELECT count(*) FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5)\n"
    "UNION ALL SELECT 'pairs_unique', 0, (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))\n"
    "UNION ALL SELECT 'every_user_rates', (SELECT count(*) FROM viewers), (SELECT count(DISTINCT user_id) FROM ratings))\n"
    "SELECT chk AS \"check\", expected, actual, expected = actual AS ok FROM c"
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-null count and percentage of every catalogue column, in one pass."""
    games = read_table(spark, data_dir, "games")
    wide = games.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in games.columns])
    long = wide.unpivot(["_rows"], games.columns, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("long"), (100.0 * F.col("nulls") / F.col("_rows")).alias("pct"))


MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct FROM games"
    for c in GAMES_COLUMNS
)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per set of catalogue columns that are null together (names in column order)."""
    games = read_table(spark, data_dir, "games")
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in games.columns])
    pattern = F.filter(names, lambda x: x.isNotNull())
    return games.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))


MISSING_PATTERNS_SQL = (
    "SELECT list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in GAMES_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS pattern, count(*) AS rows FROM games GROUP BY ALL"
)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows over whole rows (list columns aside) and over each table's key."""
    specs = [
        ("ratings", ["user_id", "item_id"]),
        ("viewers", ["user_id"]),
        ("games", ["id"]),
        ("game_reviews", ["product_id", "username", "date"]),
    ]
    out = []
    for name, key in specs:
        df = read_table(spark, data_dir, name)
        scalar = [F.col(c).cast("string") for c in df.columns if c not in ("genres", "tags", "specs")]
        whole = F.sha2(F.to_json(F.array(*scalar)), 256)  # a digest, so that no review text is shuffled
        out.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            (F.count(F.lit(1)) - F.count_distinct(whole)).alias("surplus_rows"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("surplus_keys"),
        ))
    return _union(out)


DUPLICATE_REPORT_SQL = (
    "SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS rows, (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS surplus_rows, "
    "(SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS surplus_keys\n"
    "UNION ALL SELECT 'viewers', (SELECT count(*) FROM viewers), (SELECT count(*) FROM viewers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM viewers)), "
    "(SELECT count(*) FROM viewers) - (SELECT count(DISTINCT user_id) + count(DISTINCT CASE WHEN user_id IS NULL THEN 1 END) FROM viewers)\n"
    "UNION ALL SELECT 'games', (SELECT count(*) FROM games), (SELECT count(*) FROM games) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (genres, tags, specs) FROM games)), "
    "(SELECT count(*) FROM games) - (SELECT count(*) FROM (SELECT DISTINCT id FROM games))\n"
    "UNION ALL SELECT 'game_reviews', (SELECT count(*) FROM game_reviews), (SELECT count(*) FROM game_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM game_reviews)), "
    "(SELECT count(*) FROM game_reviews) - (SELECT count(*) FROM (SELECT DISTINCT product_id, username, date FROM game_reviews))"
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of star ratings and of hours in store reviews."""
    r = P.describe(read_table(spark, data_dir, "ratings"), F.col("rating")).withColumn("variable", F.lit("ratings.rating"))
    h = P.describe(read_table(spark, data_dir, "game_reviews"), F.col("hours")).withColumn("variable", F.lit("game_reviews.hours"))
    cols = ["variable", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return r.select(*cols).unionByName(h.select(*cols))


def _describe_sql(expr: str, src: str, name: str, group: str | None = None) -> str:
    g = f"{group}, " if group else f"'{name}' AS variable, "
    return (
        f"SELECT {g}count({expr}) AS count, avg({expr}) AS mean, CASE WHEN count({expr}) >= 2 THEN stddev_samp({expr}) END AS std, "
        f"CAST(min({expr}) AS DOUBLE) AS min, quantile_cont({expr}, 0.25) AS q25, quantile_cont({expr}, 0.5) AS q50, "
        f"quantile_cont({expr}, 0.75) AS q75, CAST(max({expr}) AS DOUBLE) AS max FROM {src}"
        + (f" GROUP BY {group}" if group else "")
    )


DESCRIBE_NUMERIC_SQL = (
    _describe_sql("CAST(rating AS DOUBLE)", "ratings", "ratings.rating") + " UNION ALL "
    + _describe_sql("hours", "game_reviews", "game_reviews.hours")
)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each non-null value of the categorical fields; stars 1-5 always listed."""
    ratings = read_table(spark, data_dir, "ratings")
    viewers = read_table(spark, data_dir, "viewers")
    reviews = reviews_table(spark, data_dir)
    games = read_table(spark, data_dir, "games")
    sources = [
        ("rating", ratings, "rating"), ("gender", viewers, "gender"), ("age_code", viewers, "age_code"),
        ("occupation_code", viewers, "occupation_code"), ("recommend", reviews, "recommend"), ("early_access", games, "early_access"),
    ]
    frames = []
    for name, df, col in sources:
        vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("value"))
        counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
        if name == "rating":
            domain = spark.createDataFrame([(str(s),) for s in range(1, 6)], "value string")
            counts = domain.join(counts, "value", "full").fillna(0, ["count"])
        total = vals.count()
        frames.append(counts.select(
            F.lit(name).alias("variable"), "value", F.col("count").cast("long"),
            (F.col("count") / F.lit(float(total)) if total else F.lit(None)).cast("double").alias("share"),
        ))
    return _union(frames)


VALUE_DISTRIBUTION_SQL = (
    "WITH " + REVIEWS + ",\n"
    "v AS (SELECT 'rating' AS variable, CAST(rating AS VARCHAR) AS value FROM ratings WHERE rating IS NOT NULL\n"
    "UNION ALL SELECT 'gender', gender FROM viewers WHERE gender IS NOT NULL\n"
    "UNION ALL SELECT 'age_code', CAST(age_code AS VARCHAR) FROM viewers WHERE age_code IS NOT NULL\n"
    "UNION ALL SELECT 'occupation_code', CAST(occupation_code AS VARCHAR) FROM viewers WHERE occupation_code IS NOT NULL\n"
    "UNION ALL SELECT 'recommend', CAST(recommend AS VARCHAR) FROM reviews WHERE recommend IS NOT NULL\n"
    "UNION ALL SELECT 'early_access', CAST(early_access AS VARCHAR) FROM games WHERE early_access IS NOT NULL),\n"
    "c AS (SELECT variable, value, count(*) AS count FROM v GROUP BY ALL\n"
    "UNION ALL SELECT 'rating', d, 0 FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5')) t(d) WHERE d NOT IN (SELECT value FROM v WHERE variable = 'rating'))\n"
    "SELECT variable, value, count, count / sum(count) OVER (PARTITION BY variable) AS share FROM c"
)


def entity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user and per item of ratings and reviews; distinct owned games per user."""
    ratings = read_table(spark, data_dir, "ratings")
    reviews = reviews_table(spark, data_dir)
    own = ownership_table(spark, data_dir)

    def per(df: DataFrame, kind: str, col: str, distinct: str | None = None) -> DataFrame:
        n = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
        return df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("entity_id")).agg(n.alias("n")).select(
            F.lit(kind).alias("kind"), "entity_id", "n"
        )

    frames = [
        per(ratings, "rating_user", "user_id"), per(ratings, "rating_item", "item_id"),
        per(reviews, "review_user", "user_id"), per(reviews, "review_item", "item_id"),
        per(own.where(F.col("item_id").isNotNull()), "library_user", "user_id", "item_id"),
    ]
    return _union(frames)


ENTITY_ACTIVITY_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + "\n"
    "SELECT 'rating_user' AS kind, CAST(user_id AS VARCHAR) AS entity_id, count(*) AS n FROM ratings GROUP BY user_id\n"
    "UNION ALL SELECT 'rating_item', CAST(item_id AS VARCHAR), count(*) FROM ratings GROUP BY item_id\n"
    "UNION ALL SELECT 'review_user', user_id, count(*) FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id\n"
    "UNION ALL SELECT 'review_item', item_id, count(*) FROM reviews WHERE item_id IS NOT NULL GROUP BY item_id\n"
    "UNION ALL SELECT 'library_user', user_id, count(DISTINCT item_id) FROM ownership WHERE item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id"
)


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p90, p99 and max of reviews per user, reviews per item and mean playtime per user."""
    reviews = reviews_table(spark, data_dir).where(F.col("item_id").isNotNull())
    own = ownership_table(spark, data_dir)
    measured = {
        "reviews_per_user": reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("v")),
        "reviews_per_item": reviews.groupBy("item_id").agg(F.count(F.lit(1)).alias("v")),
        "mean_playtime_per_user": own.groupBy("user_id").agg(F.avg("playtime_forever").alias("v")),
    }
    return P.quantiles_by_selection(_union([df.select(F.lit(name).alias("metric"), F.col("v").cast("double").alias("v")) for name, df in measured.items()]))


ACTIVITY_QUANTILES_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + ",\n"
    "u AS (SELECT count(*) AS v FROM reviews WHERE item_id IS NOT NULL GROUP BY user_id),\n"
    "i AS (SELECT count(*) AS v FROM reviews WHERE item_id IS NOT NULL GROUP BY item_id),\n"
    "p AS (SELECT avg(playtime_forever) AS v FROM ownership GROUP BY user_id)\n"
    + " UNION ALL ".join(
        f"SELECT '{n}' AS metric, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.99) AS p99, CAST(max(v) AS DOUBLE) AS max FROM {s} WHERE v IS NOT NULL"
        for n, s in [("reviews_per_user", "u"), ("reviews_per_item", "i"), ("mean_playtime_per_user", "p")]
    )
)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of store-review hours and of log10(playtime + 1)."""
    hours = P.histogram(read_table(spark, data_dir, "game_reviews"), F.col("hours"), "hours")
    own = ownership_table(spark, data_dir)
    logp = P.histogram(own, F.log10(F.col("playtime_forever") + 1), "log_playtime")
    return hours.unionByName(logp)


def _histogram_sql(expr: str, src: str, name: str) -> str:
    return (
        f"(WITH x AS (SELECT {expr} AS x FROM {src} WHERE {expr} IS NOT NULL), s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM x),\n"
        "r AS (SELECT x, floor((x - lo) / w) AS b0, lo, hi, w FROM x, s WHERE hi > lo),\n"
        "b AS (SELECT CAST(least(greatest(CASE WHEN x < lo + b0 * w THEN b0 - 1 WHEN x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), 49) AS INTEGER) AS bin FROM r),\n"
        "g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))\n"
        f"SELECT '{name}' AS variable, g.bin, CASE WHEN s.hi > s.lo THEN s.lo + g.bin * s.w ELSE s.lo END AS lo_edge, "
        "CASE WHEN s.hi > s.lo THEN s.lo + (g.bin + 1) * s.w ELSE s.lo END AS hi_edge, "
        "CASE WHEN s.hi > s.lo THEN (SELECT count(*) FROM b WHERE b.bin = g.bin) WHEN g.bin = 0 THEN (SELECT count(*) FROM x) ELSE 0 END AS count FROM g, s)"
    )


HISTOGRAM_SQL = (
    "WITH " + OWNERSHIP + "\nSELECT * FROM " + _histogram_sql("hours", "game_reviews", "hours")
    + " UNION ALL SELECT * FROM " + _histogram_sql("log10(playtime_forever + 1)", "ownership", "log_playtime")
)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outliers of helpful votes, review length, playtime and price."""
    raw = _raw_reviews(spark, data_dir)
    own = ownership_table(spark, data_dir)
    games = read_table(spark, data_dir, "games")
    return _union([
        P.iqr_outliers(raw, T.first_digit_run("helpful"), "helpful_votes"),
        P.iqr_outliers(raw, T.text_length("review"), "review_len"),
        P.iqr_outliers(own, F.col("playtime_forever"), "playtime_forever"),
        P.iqr_outliers(games, T.price_numeric("price"), "price"),
    ])


def _iqr_sql(expr: str, src: str, name: str) -> str:
    return (
        f"(WITH x AS (SELECT CAST({expr} AS DOUBLE) AS x FROM {src} WHERE {expr} IS NOT NULL), "
        "q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM x)\n"
        f"SELECT '{name}' AS variable, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
        "(SELECT count(*) FROM x WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers, "
        "100.0 * (SELECT count(*) FROM x WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) / n AS pct FROM q)"
    )


IQR_OUTLIERS_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + "\n"
    + " UNION ALL ".join([
        "SELECT * FROM " + _iqr_sql(helpful_votes_sql("helpful"), "reviews", "helpful_votes"),
        "SELECT * FROM " + _iqr_sql(text_length_sql("review"), "reviews", "review_len"),
        "SELECT * FROM " + _iqr_sql("playtime_forever", "ownership", "playtime_forever"),
        "SELECT * FROM " + _iqr_sql(price_numeric_sql("price"), "games", "price"),
    ])
)


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density and sparsity of the explicit and the implicit user-item matrix."""
    ratings = read_table(spark, data_dir, "ratings")
    e = ratings.agg(F.count(F.lit(1)).alias("rows")).first()[0]
    eu = read_table(spark, data_dir, "viewers").count()
    ei = read_table(spark, data_dir, "movies").count()
    rv = reviews_table(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    i = rv.agg(F.count(F.lit(1)), F.count_distinct("user_id"), F.count_distinct("item_id")).first()
    rows = []
    for name, n, u, it in [("explicit", e, eu, ei), ("implicit", i[0], i[1], i[2])]:
        dens = float(n) / (float(u) * float(it)) if u and it else None
        rows.append((name, n, u, it, dens, None if dens is None else 1.0 - dens))
    return spark.createDataFrame(rows, "dataset string, rows long, users long, items long, density double, sparsity double")


MATRIX_SPARSITY_SQL = (
    "WITH " + REVIEWS + ", rv AS (SELECT * FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL),\n"
    "s AS (SELECT 'explicit' AS dataset, (SELECT count(*) FROM ratings) AS rows, (SELECT count(*) FROM viewers) AS users, (SELECT count(*) FROM movies) AS items\n"
    "UNION ALL SELECT 'implicit', count(*), count(DISTINCT user_id), count(DISTINCT item_id) FROM rv)\n"
    "SELECT dataset, rows, users, items, CAST(rows AS DOUBLE) / (CAST(users AS DOUBLE) * items) AS density, 1 - CAST(rows AS DOUBLE) / (CAST(users AS DOUBLE) * items) AS sparsity FROM s"
)


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, ratings and mean rating per genre (a film counts in each of its genres)."""
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    fg = movies.select("item_id", F.explode(codes.genre_list("genres")).alias("genre"))
    n_items = fg.groupBy("genre").agg(F.count(F.lit(1)).alias("n_items"))
    # Aggregate ratings per film before the genre fan-out, so the join carries one row per film.
    per_film = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"), F.count("rating").alias("_c"))
    per_genre = fg.join(per_film, "item_id").groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_c")).alias("mean_rating")
    )
    return n_items.join(per_genre, "genre", "left").select(
        "genre", "n_items", F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"), F.col("mean_rating").cast("double")
    )


GENRE_STATS_SQL = (
    "WITH fg AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)\n"
    "SELECT fg.genre, count(DISTINCT fg.item_id) AS n_items, count(r.item_id) AS n_ratings, avg(r.rating) AS mean_rating "
    "FROM fg LEFT JOIN ratings r ON r.item_id = fg.item_id GROUP BY fg.genre"
)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store reviews per calendar month of their 'YYYY-MM-DD' date."""
    gr = read_table(spark, data_dir, "game_reviews")
    return gr.select(T.iso_month("date").alias("month")).where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews")
    )


MONTHLY_VOLUME_SQL = (
    "SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS reviews FROM (SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM game_reviews) WHERE d IS NOT NULL GROUP BY 1"
)


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per release year, 2000-2020 inclusive."""
    games = read_table(spark, data_dir, "games")
    y = T.release_year("release_date")
    return games.select(y.alias("release_year")).where(F.col("release_year").between(2000, 2020)).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("games")
    )


RELEASES_PER_YEAR_SQL = (
    "SELECT CAST(y AS INTEGER) AS release_year, count(*) AS games FROM (SELECT " + release_year_sql("release_date")
    + " AS y FROM games) WHERE y BETWEEN 2000 AND 2020 GROUP BY y"
)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parse rate, date range and span, largest helpful votes and playtime, in one row."""
    raw = _raw_reviews(spark, data_dir)
    own = ownership_table(spark, data_dir)
    d = T.posted_date("posted")
    r = raw.agg(
        F.count(F.lit(1)).alias("reviews"),
        (100.0 * F.count(d) / F.count(F.lit(1))).alias("parsed_pct"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.max(T.first_digit_run("helpful")).alias("max_helpful_votes"),
    )
    m = own.agg((F.max("playtime_forever") / 60.0).alias("max_playtime_hours"))
    row = r.first()
    mx = m.first()[0]
    span = (row["last_date"] - row["first_date"]).days / 365.25 if row["first_date"] else None
    return spark.createDataFrame(
        [(row["reviews"], row["parsed_pct"], row["first_date"], row["last_date"], span, row["max_helpful_votes"], mx)],
        "reviews long, parsed_pct double, first_date date, last_date date, span_years double, max_helpful_votes long, max_playtime_hours double",
    )


CLEANING_REPORT_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + ",\nc AS (SELECT " + posted_date_sql("posted") + " AS d, " + helpful_votes_sql("helpful") + " AS h FROM reviews)\n"
    "SELECT count(*) AS reviews, 100.0 * count(d) / count(*) AS parsed_pct, min(d) AS first_date, max(d) AS last_date, "
    "datediff('day', min(d), max(d)) / 365.25 AS span_years, max(h) AS max_helpful_votes, "
    "(SELECT max(playtime_forever) / 60.0 FROM ownership) AS max_playtime_hours FROM c"
)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares of the recommend flag and the spread of per-user positive rates."""
    rv = reviews_table(spark, data_dir).where(F.col("recommend").isNotNull())
    pos = F.col("recommend").cast("double")
    per_user = rv.groupBy("user_id").agg(F.avg(pos).alias("_rate"))
    overall = rv.agg(F.count(F.lit(1)).alias("reviews"), F.avg(pos).alias("positive_share")).first()
    users = per_user.agg(
        F.count(F.lit(1)).alias("users"), F.avg("_rate").alias("mean_user_rate"),
        F.count_if(F.col("_rate") == 1.0).alias("always_positive"), F.count_if(F.col("_rate") == 0.0).alias("never_positive"),
    ).first()
    share = overall["positive_share"]
    return spark.createDataFrame(
        [(overall["reviews"], share, None if share is None else 1.0 - share, users["users"], users["mean_user_rate"], users["always_positive"], users["never_positive"])],
        "reviews long, positive_share double, negative_share double, users long, mean_user_rate double, always_positive long, never_positive long",
    )


LABEL_BALANCE_SQL = (
    "WITH " + REVIEWS + ", rv AS (SELECT * FROM reviews WHERE recommend IS NOT NULL),\n"
    "u AS (SELECT user_id, avg(CAST(recommend AS DOUBLE)) AS rate FROM rv GROUP BY user_id)\n"
    "SELECT (SELECT count(*) FROM rv) AS reviews, (SELECT avg(CAST(recommend AS DOUBLE)) FROM rv) AS positive_share, "
    "1 - (SELECT avg(CAST(recommend AS DOUBLE)) FROM rv) AS negative_share, count(*) AS users, avg(rate) AS mean_user_rate, "
    "count(*) FILTER (WHERE rate = 1) AS always_positive, count(*) FILTER (WHERE rate = 0) AS never_positive FROM u"
)


# ---------------------------------------------------------------- per-review features and correlations

def _review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_reviews(spark, data_dir)
    play = max_playtime(ownership_table(spark, data_dir))
    return raw.join(play, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", "recommend", T.recommend_label("recommend").alias("label"), "minutes",
        F.log1p(F.coalesce(F.col("minutes"), F.lit(0))).alias("log_playtime"),
        T.text_length("review").alias("review_len"), T.first_digit_run("helpful").alias("helpful_votes"),
    )


def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the recommend label with three review features, with t and two-sided p."""
    feats = _review_features(spark, data_dir).where(F.col("recommend").isNotNull())
    names = ["log_playtime", "review_len", "helpful_votes"]
    row = feats.agg(F.count(F.lit(1)).alias("n"), *[P.pearson(F.col("label"), F.col(c)).alias(c) for c in names]).first()
    n = row["n"]
    out = []
    for c in names:
        r = row[c]
        t = None
        if r is not None and n > 2:
            t = float("inf") if abs(r) >= 1.0 else r * ((n - 2) / (1 - r * r)) ** 0.5
        out.append((c, n, r, t, t_two_sided_p(t, n - 2) if t is not None else None))
    return spark.createDataFrame(out, "feature string, n long, r double, t double, p_value double")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of seven per-review features, nulls dropped pairwise."""
    feats = interaction_features(spark, data_dir)
    names = ["label", "log_playtime", "playtime_pct", "user_activity", "item_popularity", "review_len", "helpful_votes"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n_{a}_{b}"), P.pearson(F.col(a), F.col(b)).alias(f"r_{a}_{b}")]
    row = feats.agg(*aggs).first()
    return spark.createDataFrame([(a, b, row[f"n_{a}_{b}"], row[f"r_{a}_{b}"]) for a, b in pairs], "a string, b string, n long, r double")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per review: playtime, its percentile within the item, activity, text and catalogue fields.

    The per-review table feeds the percentile ranks, the user and item counts
    and the final join, so it is checkpointed once instead of being rebuilt
    from the two nested logs for each of them.
    """
    feats = freeze(_review_features(spark, data_dir))
    feats = feats.withColumn("_lp", F.when(F.col("minutes").isNotNull(), F.col("log_playtime")))
    feats = P.average_rank_in_group(feats, "item_id", "_lp", "playtime_pct")
    users = feats.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_activity"))
    items = feats.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("item_popularity"))
    games = read_table(spark, data_dir, "games").where(F.col("id").isNotNull())
    one = games.groupBy("id").agg(F.max_by(F.struct("price", "release_date"), F.struct("price", "release_date")).alias("_g"))
    cat = one.select(
        F.col("id").alias("item_id"), T.price_numeric("_g.price").alias("price_numeric"), T.release_year("_g.release_date").alias("release_year")
    ).withColumn("is_free", T.is_free("price_numeric"))
    return (
        feats.join(users, "user_id", "left").join(items, "item_id", "left").join(cat, "item_id", "left")
        .select(
            "user_id", "item_id", "label", "log_playtime", "playtime_pct", "user_activity", "item_popularity",
            "review_len", "helpful_votes", "price_numeric", "is_free", "release_year",
        )
    )


_FEATURES = (
    REVIEWS + ", " + OWNERSHIP + ",\n"
    "play AS (SELECT user_id, item_id, max(playtime_forever) AS m FROM ownership GROUP BY ALL),\n"
    "rows AS (SELECT r.user_id, r.item_id, CAST(r.recommend AS DOUBLE) AS label, p.m AS minutes, ln(1 + coalesce(p.m, 0)) AS log_playtime, "
    + text_length_sql("r.review") + " AS review_len, " + helpful_votes_sql("r.helpful") + " AS helpful_votes "
    "FROM reviews r LEFT JOIN play p ON p.user_id = r.user_id AND p.item_id = r.item_id),\n"
    "ranked AS (SELECT *, count(minutes) OVER (PARTITION BY item_id) AS n, count(*) OVER (PARTITION BY item_id, minutes) AS tied, "
    "rank() OVER (PARTITION BY item_id ORDER BY minutes NULLS LAST) AS first FROM rows),\n"
    "feats AS (SELECT user_id, item_id, label, log_playtime, CASE WHEN minutes IS NOT NULL THEN (first + (tied - 1) / 2.0) / n END AS playtime_pct, "
    "count(*) OVER (PARTITION BY user_id) AS user_activity, CASE WHEN item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_id) END AS item_popularity, "
    "review_len, helpful_votes FROM ranked)"
)
INTERACTION_FEATURES_SQL = (
    "WITH " + _FEATURES + ",\ncat AS (SELECT id, " + price_numeric_sql("price") + " AS price_numeric, CAST(" + release_year_sql("release_date")
    + " AS INTEGER) AS release_year FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY price DESC NULLS LAST, release_date DESC NULLS LAST) AS k "
    "FROM games WHERE id IS NOT NULL) WHERE k = 1)\n"
    "SELECT f.*, price_numeric, CASE WHEN id IS NOT NULL THEN coalesce(price_numeric = 0, false) END AS is_free, release_year FROM feats f LEFT JOIN cat c ON c.id = f.item_id"
)
_FEATURE_NAMES = ["label", "log_playtime", "playtime_pct", "user_activity", "item_popularity", "review_len", "helpful_votes"]
CORRELATION_MATRIX_SQL = "WITH " + _FEATURES + "\n" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*) AS n, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END AS r "
    f"FROM feats WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for k, a in enumerate(_FEATURE_NAMES) for b in _FEATURE_NAMES[k + 1 :]
)


# ---------------------------------------------------------------- coverage, rates, profiles

def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of referenced game ids without a catalogue row, per referencing source."""
    ids = read_table(spark, data_dir, "games").where(F.col("id").isNotNull()).select(F.col("id").alias("item_id")).distinct()
    sources = [
        ("reviews", reviews_table(spark, data_dir).select("item_id")),
        ("ownership", ownership_table(spark, data_dir).select("item_id")),
        ("store_reviews", read_table(spark, data_dir, "game_reviews").select(F.col("product_id").alias("item_id"))),
    ]
    frames = []
    for name, df in sources:
        refs = df.where(F.col("item_id").isNotNull()).distinct()
        tagged = refs.join(ids.withColumn("_known", F.lit(True)), "item_id", "left")
        frames.append(tagged.agg(
            F.lit(name).alias("source"), F.count(F.lit(1)).alias("distinct_items"), F.count_if(F.col("_known").isNull()).alias("missing"),
        ).withColumn("missing_share", F.col("missing") / F.col("distinct_items")))
    return _union(frames)


KEY_COVERAGE_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + ",\nids AS (SELECT DISTINCT id FROM games WHERE id IS NOT NULL),\n"
    "refs AS (SELECT DISTINCT 'reviews' AS source, item_id FROM reviews WHERE item_id IS NOT NULL "
    "UNION SELECT DISTINCT 'ownership', item_id FROM ownership WHERE item_id IS NOT NULL "
    "UNION SELECT DISTINCT 'store_reviews', product_id FROM game_reviews WHERE product_id IS NOT NULL)\n"
    "SELECT source, count(*) AS distinct_items, count(*) FILTER (WHERE item_id NOT IN (SELECT id FROM ids)) AS missing, "
    "count(*) FILTER (WHERE item_id NOT IN (SELECT id FROM ids)) / count(*) AS missing_share FROM refs GROUP BY source"
)


def positive_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rate of reviews per catalogue genre (cleaned, distinct genres per game)."""
    games = read_table(spark, data_dir, "games").where(F.col("id").isNotNull())
    genres = games.select(F.col("id").alias("item_id"), F.explode(clean_token_lists(F.coalesce("genres", F.array().cast("array<string>")))).alias("genre")).distinct()
    rv = reviews_table(spark, data_dir).where(F.col("recommend").isNotNull() & F.col("item_id").isNotNull())
    # Reviews are reduced to counts per item before the fan-out to genres.
    per_item = rv.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if("recommend").alias("_p"))
    return per_item.join(genres, "item_id").groupBy("genre").agg(
        F.sum("_n").alias("reviews"), (F.sum("_p") / F.sum("_n")).alias("positive_rate")
    )


POSITIVE_RATE_BY_GENRE_SQL = (
    "WITH " + REVIEWS + ",\ntagged AS (SELECT DISTINCT id, regexp_replace(replace(replace(g, '&amp;', '&'), '&#39;', chr(39)), '^\\s+|\\s+$', '', 'g') AS genre "
    "FROM (SELECT id, UNNEST(genres) AS g FROM games WHERE id IS NOT NULL))\n"
    "SELECT genre, count(*) AS reviews, avg(CAST(recommend AS DOUBLE)) AS positive_rate FROM reviews r JOIN tagged t ON t.id = r.item_id "
    "WHERE recommend IS NOT NULL AND genre <> '' GROUP BY genre"
)


def positive_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rate of reviews per month of posting (undated reviews left out)."""
    rv = reviews_table(spark, data_dir).where(F.col("recommend").isNotNull())
    m = F.trunc(T.posted_date("posted"), "month")
    return rv.select(m.alias("month"), "recommend").where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("recommend").cast("double")).alias("positive_rate")
    )


POSITIVE_RATE_TREND_SQL = (
    "WITH " + REVIEWS + "\nSELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS reviews, avg(CAST(recommend AS DOUBLE)) AS positive_rate "
    "FROM (SELECT " + posted_date_sql("posted") + " AS d, recommend FROM reviews WHERE recommend IS NOT NULL) WHERE d IS NOT NULL GROUP BY 1"
)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games owned, total playtime, reviews written and positive rate per user of either log."""
    own = ownership_table(spark, data_dir).where(F.col("item_id").isNotNull())
    per_pair = own.groupBy("user_id", "item_id").agg(F.max("playtime_forever").alias("_m"))
    lib = per_pair.groupBy("user_id").agg(F.count(F.lit(1)).alias("games_owned"), F.sum("_m").alias("total_playtime"))
    rv = reviews_table(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("recommend").cast("double")).alias("positive_rate")
    )
    users = read_table(spark, data_dir, "user_library").select("user_id").unionByName(
        read_table(spark, data_dir, "user_reviews").select("user_id")
    ).where(F.col("user_id").isNotNull()).distinct()
    return users.join(lib, "user_id", "left").join(rv, "user_id", "left").select(
        "user_id", F.coalesce("games_owned", F.lit(0)).cast("long").alias("games_owned"),
        F.coalesce("total_playtime", F.lit(0)).cast("long").alias("total_playtime"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "positive_rate",
    )


USER_PROFILE_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + ",\n"
    "users AS (SELECT user_id FROM user_library WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_reviews WHERE user_id IS NOT NULL),\n"
    "pp AS (SELECT user_id, item_id, max(playtime_forever) AS m FROM ownership WHERE item_id IS NOT NULL GROUP BY ALL),\n"
    "lib AS (SELECT user_id, count(*) AS g, sum(m) AS t FROM pp GROUP BY user_id),\n"
    "rv AS (SELECT user_id, count(*) AS n, avg(CAST(recommend AS DOUBLE)) AS rate FROM reviews GROUP BY user_id)\n"
    "SELECT u.user_id, coalesce(lib.g, 0) AS games_owned, CAST(coalesce(lib.t, 0) AS BIGINT) AS total_playtime, coalesce(rv.n, 0) AS reviews, rv.rate AS positive_rate "
    "FROM users u LEFT JOIN lib ON u.user_id = lib.user_id LEFT JOIN rv ON u.user_id = rv.user_id"
)


def review_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of review length (code points) for recommending and other reviews."""
    raw = _raw_reviews(spark, data_dir).where(F.col("recommend").isNotNull()).withColumn("_len", T.text_length("review"))
    return P.describe(raw, F.col("_len"), ["recommend"])


REVIEW_LENGTH_BY_LABEL_SQL = (
    "WITH " + REVIEWS + ", x AS (SELECT recommend, CAST(" + text_length_sql("review") + " AS DOUBLE) AS len FROM reviews WHERE recommend IS NOT NULL)\n"
    + _describe_sql("len", "x", "", group="recommend")
)


def percentile_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank (average rank / group size) of store-review hours within each game."""
    gr = read_table(spark, data_dir, "game_reviews").select("product_id", "username", "date", "hours")
    return P.average_rank_in_group(gr, "product_id", "hours", "pct").select("product_id", "username", "date", "hours", "pct")


PERCENTILE_IN_GROUP_SQL = (
    "SELECT product_id, username, date, hours, CASE WHEN hours IS NOT NULL THEN "
    "(rank() OVER w + (count(*) OVER (PARTITION BY product_id, hours) - 1) / 2.0) / count(hours) OVER (PARTITION BY product_id) END AS pct "
    "FROM game_reviews WINDOW w AS (PARTITION BY product_id, hours IS NULL ORDER BY hours)"
)


def playtime_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of log10(playtime + 1) per recommend value, for reviewers who played."""
    own = ownership_table(spark, data_dir)
    play = own.groupBy("user_id", "item_id").agg(F.sum("playtime_forever").alias("_s"))
    rv = reviews_table(spark, data_dir).where(F.col("recommend").isNotNull())
    x = rv.join(play, ["user_id", "item_id"]).where(F.col("_s") > 0).select("recommend", F.log10(F.col("_s") + 1).alias("x"))
    q = x.groupBy("recommend").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("x", 0.25).alias("q1"), F.percentile("x", 0.5).alias("median"), F.percentile("x", 0.75).alias("q3"),
    )
    fences = q.select("recommend", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"), (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    wh = x.join(F.broadcast(fences), "recommend").groupBy("recommend").agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("whisker_hi"),
    )
    return q.join(wh, "recommend").select("recommend", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi")


PLAYTIME_BY_LABEL_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + ",\nplay AS (SELECT user_id, item_id, sum(playtime_forever) AS s FROM ownership GROUP BY ALL),\n"
    "x AS (SELECT r.recommend, log10(p.s + 1) AS x FROM reviews r JOIN play p ON r.user_id = p.user_id AND r.item_id = p.item_id WHERE r.recommend IS NOT NULL AND p.s > 0),\n"
    "q AS (SELECT recommend, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM x GROUP BY recommend)\n"
    "SELECT q.recommend, n, q1, median, q3, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi "
    "FROM q JOIN x ON q.recommend = x.recommend GROUP BY q.recommend, n, q1, median, q3"
)


# ---------------------------------------------------------------- top lists and joins

def _game_names(spark: SparkSession, data_dir: str) -> DataFrame:
    games = read_table(spark, data_dir, "games").where(F.col("id").isNotNull())
    return games.groupBy(F.col("id").alias("item_id")).agg(F.max("app_name").alias("_name"))


def top_reviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most-reviewed games with their names (id when unnamed)."""
    rv = reviews_table(spark, data_dir).where(F.col("item_id").isNotNull())
    top = rv.groupBy("item_id").agg(F.count(F.lit(1)).alias("reviews")).orderBy(F.col("reviews").desc(), F.col("item_id").asc()).limit(15)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("reviews").desc(), F.col("item_id").asc())))
    return ranked.join(_game_names(spark, data_dir), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", F.coalesce("_name", "item_id").alias("name"), "reviews"
    )


TOP_REVIEWED_ITEMS_SQL = (
    "WITH " + REVIEWS + ", names AS (SELECT id, max(app_name) AS name FROM games WHERE id IS NOT NULL GROUP BY id),\n"
    "c AS (SELECT item_id, count(*) AS reviews FROM reviews WHERE item_id IS NOT NULL GROUP BY item_id ORDER BY reviews DESC, item_id LIMIT 15)\n"
    "SELECT CAST(row_number() OVER (ORDER BY reviews DESC, item_id) AS INTEGER) AS rank, item_id, coalesce(n.name, item_id) AS name, reviews "
    "FROM c LEFT JOIN names n ON n.id = c.item_id"
)


def top_played_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 games with the largest total lifetime playtime, in hours."""
    own = ownership_table(spark, data_dir).where(F.col("item_id").isNotNull())
    top = own.groupBy("item_id").agg(F.sum("playtime_forever").alias("_s")).where(F.col("_s").isNotNull())
    top = top.orderBy(F.col("_s").desc(), F.col("item_id").asc()).limit(15)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("_s").desc(), F.col("item_id").asc())))
    return ranked.join(_game_names(spark, data_dir), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", F.coalesce("_name", "item_id").alias("name"), (F.col("_s") / 60.0).alias("hours")
    )


TOP_PLAYED_ITEMS_SQL = (
    "WITH " + OWNERSHIP + ", names AS (SELECT id, max(app_name) AS name FROM games WHERE id IS NOT NULL GROUP BY id),\n"
    "c AS (SELECT item_id, sum(playtime_forever) AS s FROM ownership WHERE item_id IS NOT NULL GROUP BY item_id HAVING s IS NOT NULL ORDER BY s DESC, item_id LIMIT 15)\n"
    "SELECT CAST(row_number() OVER (ORDER BY s DESC, item_id) AS INTEGER) AS rank, item_id, coalesce(n.name, item_id) AS name, s / 60.0 AS hours "
    "FROM c LEFT JOIN names n ON n.id = c.item_id"
)


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent genres and the 20 most frequent tags, elements compared as stored."""
    games = read_table(spark, data_dir, "games")
    frames = []
    for name in ("genres", "tags"):
        counts = games.select(F.explode(name).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
        top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(20)
        frames.append(top.select(
            F.lit(name).alias("list_name"),
            F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("token").asc())).cast("int").alias("rank"), "token", "count",
        ))
    return _union(frames)


TOP_TOKENS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{n}' AS list_name, CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank, token, count(*) AS count "
    f"FROM (SELECT unnest({n}) AS token FROM games) GROUP BY token ORDER BY rank LIMIT 20)"
    for n in ("genres", "tags")
)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with the rating user's demographics and the film's title and genres (inner joins)."""
    r = read_table(spark, data_dir, "ratings")
    v = read_table(spark, data_dir, "viewers")
    m = read_table(spark, data_dir, "movies")
    return r.join(v, "user_id").join(m, "item_id").select(
        "user_id", "item_id", "rating", "rated_at", "gender", "age_code", "occupation_code", "zip_code", "title", "genres"
    )


ENRICH_RATINGS_SQL = (
    "SELECT r.user_id, r.item_id, r.rating, r.rated_at, v.gender, v.age_code, v.occupation_code, v.zip_code, m.title, m.genres "
    "FROM ratings r JOIN viewers v ON r.user_id = v.user_id JOIN movies m ON r.item_id = m.item_id"
)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated film id with its title, or 'Movie <id>' when the catalogue lacks it."""
    r = read_table(spark, data_dir, "ratings").select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return _attach_titles(r, read_table(spark, data_dir, "movies")).select("item_id", "title")


ATTACH_TITLES_SQL = (
    "SELECT r.item_id, coalesce(max(m.title), 'Movie ' || CAST(r.item_id AS VARCHAR)) AS title FROM (SELECT DISTINCT item_id FROM ratings WHERE item_id IS NOT NULL) r "
    "LEFT JOIN movies m ON m.item_id = r.item_id GROUP BY r.item_id"
)


# ---------------------------------------------------------------- approximate sketches

def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of store reviews per game (rank error well under 1%); exact product count."""
    gr = read_table(spark, data_dir, "game_reviews")
    per = gr.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return per.agg(F.count(F.lit(1)).alias("products"), q.alias("_q")).select(
        "products", *[F.col("_q")[i].cast("double").alias(f"p{p}") for i, p in enumerate((50, 90, 99))]
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: exact store reviews and approximate distinct reviewer names (HyperLogLog++, ~1% error)."""
    gr = read_table(spark, data_dir, "game_reviews")
    return gr.select(T.iso_month("date").alias("month"), "username").where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("username", 0.01).alias("reviewers")
    )
