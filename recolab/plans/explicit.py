"""Explicit-feedback jobs over a data folder: splits, features, factorisation, segments, cold start.

Each public function takes ``(spark, data_dir)``; ``*_SQL`` constants state
exactly-defined results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import random
import statistics

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolab.functions.codes import GENRES, genre_list
from recolab.functions.hashing import seeded_hash
from recolab.models.mf import MFModel, fit_biased_mf as _fit_mf, load_mf, save_mf
from recolab.models.segments import assign_segments, fit_segments as _fit_segments, load_segments, save_segments, segment_sizes
from recolab.operators import features as FE
from recolab.operators import metrics as M
from recolab.operators.blocked import mf_genre_boost_scorer, mf_scorer
from recolab.operators.bounded import bounded_top_n, mf_bound, mf_genre_boost_bound
from recolab.operators.recommend import attach_titles
from recolab.operators.splits import kfold_split as _kfold, stratified_split as _stratified
from recolab.session import freeze, fresh_dir
from recolab.sources.tables import read_table

# Defaults of the factorisation fitted by the whole jobs.
MF_PARAMS = {"rank": 8, "max_iter": 8, "reg": 0.5, "bias_reg": 10.0, "bias_iterations": 2}
HIGH_RATING = 4.0
LIKED_BOOST = 0.5
FALLBACK_MIN_RATINGS = 5


def _valid_ratings(spark: SparkSession, data_dir: str, domain_only: bool = False) -> DataFrame:
    r = read_table(spark, data_dir, "ratings").where(F.col("rating").isNotNull())
    if domain_only:
        r = r.where(F.col("rating").between(1, 5))
    return r.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"), "rated_at")


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, round(0.2·n) seeded rows 'test' (halves to even), the rest 'train'."""
    return _stratified(_valid_ratings(spark, data_dir), 0.2, seed=42).select("user_id", "item_id", "rating", "rated_at", "split")


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating in one of five seeded, shuffled folds whose sizes differ by at most one."""
    return _kfold(_valid_ratings(spark, data_dir), 5, seed=42).select("user_id", "item_id", "rating", "rated_at", "fold")


def sample_users(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct rating users drawn by a seeded hash (a top-k, not a sort of everything)."""
    users = read_table(spark, data_dir, "ratings").select("user_id").distinct()
    return users.withColumn("_h", seeded_hash(seed, "user_id")).orderBy("_h", "user_id").limit(n).select("user_id")


# ---------------------------------------------------------------- features

def genre_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per user and film genre, 0 where the user rated no film of the genre."""
    return FE.genre_preference(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


GENRE_PREFERENCE_SQL = (
    "WITH rg AS (SELECT r.user_id, g.genre, r.rating FROM ratings r JOIN (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies) g "
    "ON r.item_id = g.item_id WHERE r.rating IS NOT NULL),\n"
    "users AS (SELECT DISTINCT user_id FROM rg), gl(genre) AS (VALUES "
    + ", ".join("('" + g.replace("'", "''") + "')" for g in GENRES)
    + ")\nSELECT u.user_id, gl.genre, coalesce((SELECT avg(rating) FROM rg WHERE rg.user_id = u.user_id AND rg.genre = gl.genre), 0.0) AS preference "
    "FROM users u, gl"
)


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FE.Standardiser]:
    return FE.user_features(read_table(spark, data_dir, "viewers"), read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """21 z-scored features per viewer: age, gender, occupation codes and 18 genre preferences."""
    feats, _ = _features(spark, data_dir)
    return feats


def new_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles in the form a sign-up form gives: demographics and the genres the person likes.

    Built from the viewers table, with liked genres = those the viewer rates
    4 or more on average; a viewer with no such genre likes none.
    """
    prefs = FE.genre_preference(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
    liked = prefs.where(F.col("preference") >= HIGH_RATING).groupBy("user_id").agg(F.sort_array(F.collect_set("genre")).alias("liked_genres"))
    viewers = read_table(spark, data_dir, "viewers")
    return viewers.join(liked, "user_id", "left").select(
        F.col("user_id").alias("profile_id"), "age_code", "gender", "occupation_code",
        F.coalesce("liked_genres", F.array().cast("array<string>")).alias("liked_genres"),
    )


def encode_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-user profiles placed in the known users' standardised feature space."""
    _, scaler = _features(spark, data_dir)
    return FE.encode_cold_users(new_user_profiles(spark, data_dir), scaler).select("profile_id", "liked_genres", "known", "features")


# ---------------------------------------------------------------- factorisation

def _model_table(model: MFModel) -> DataFrame:
    users = model.users.select(F.lit("user").alias("entity"), F.col("user_id").cast("string").alias("id"), "bias", "factors")
    items = model.items.select(F.lit("item").alias("entity"), F.col("item_id").cast("string").alias("id"), "bias", "factors")
    spark = model.users.sparkSession
    mu = spark.createDataFrame([("global", None, float(model.mu), [])], "entity string, id string, bias double, factors array<double>")
    return mu.unionByName(users).unionByName(items)


def fit_biased_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biased factorisation of the 1-5 star ratings, as one table of global, user and item terms."""
    return _model_table(_fit_mf(_valid_ratings(spark, data_dir, domain_only=True), **MF_PARAMS))


def _fold_errors(ratings: DataFrame, k: int, params: dict, seed: int = 42, folded: DataFrame | None = None) -> list[tuple[int, int, float, float, float]]:
    """Per fold: rows, RMSE, MAE and the RMSE of predicting the training mean; ``folded`` reuses a fold assignment."""
    folded = folded if folded is not None else freeze(_kfold(ratings, k, seed=seed))
    out = []
    for f in range(k):
        train = folded.where(F.col("fold") != f)
        test = folded.where(F.col("fold") == f)
        model = _fit_mf(train, seed=seed, **params)
        err = M.rating_error(model.score(test.select("user_id", "item_id", "rating"))).first()
        mu = model.mu
        base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mu)) ** 2))).first()[0]
        out.append((f, err["n"], err["rmse"], err["mae"], base))
    return out


def cross_validate_mf(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-fold RMSE and MAE of the factorisation, and a summary row (fold −1) with both spreads."""
    errs = _fold_errors(_valid_ratings(spark, data_dir, domain_only=True), k, MF_PARAMS)
    rmses = [e[2] for e in errs]
    rows = [(f, n, r, a, None, None) for f, n, r, a, _ in errs]
    rows.append((
        -1, sum(e[1] for e in errs), statistics.fmean(rmses), statistics.fmean(e[3] for e in errs),
        statistics.pstdev(rmses), statistics.stdev(rmses) if len(rmses) > 1 else None,
    ))
    return spark.createDataFrame(rows, "fold int, n long, rmse double, mae double, rmse_std_pop double, rmse_std_sample double")


#: Iterations that a trial gets at most in each round of the search; the last round runs them all.
SEARCH_ROUNDS = (3, 10, None)


def tune_mf(spark: SparkSession, data_dir: str, trials: int = 30, folds: int = 3, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Seeded search over 20-200 factors, 10-50 iterations and both regularisations, by k-fold cross-validated RMSE.

    Every trial is scored after a few iterations; the best third goes on with more,
    and the best third of these runs to the end, so that long fits are spent on good settings only.
    All trials share one fold assignment and run ``parallelism`` at a time.  Returns every
    trial, those that got furthest first, then by error (rank 1 is the pick), with the
    ``iterations`` that its error was measured after.
    """
    from concurrent.futures import ThreadPoolExecutor

    ratings = _valid_ratings(spark, data_dir, domain_only=True)
    folded = freeze(_kfold(ratings, folds, seed=seed))
    rng = random.Random(seed)
    settings = {
        t: {"rank": rng.randint(20, 200), "max_iter": rng.randint(10, 50), "reg": 10 ** rng.uniform(-2, 0.5), "bias_reg": 10 ** rng.uniform(0, 1.5)}
        for t in range(trials)
    }

    def run(t: int, most: int | None) -> tuple:
        params = settings[t] | {"max_iter": min(settings[t]["max_iter"], most or settings[t]["max_iter"])}
        errs = _fold_errors(ratings, folds, params, seed=seed + t, folded=folded)
        return t, params["rank"], params["max_iter"], params["reg"], params["bias_reg"], statistics.fmean(e[2] for e in errs), statistics.fmean(e[3] for e in errs)

    left, scored = list(settings), {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for turn, most in enumerate(SEARCH_ROUNDS, 1):
            found = sorted(pool.map(lambda t, most=most: run(t, most), left), key=lambda r: (r[5], r[0]))
            scored |= {r[0]: (turn, *r) for r in found}
            left = [r[0] for r in found[: max(1, len(found) // 3)]]
    ranked = sorted(scored.values(), key=lambda r: (-r[0], r[6], r[1]))
    return spark.createDataFrame(
        [(n, *r) for n, r in enumerate(ranked, 1)],
        "rank int, rounds int, trial int, factors int, iterations int, reg double, bias_reg double, cv_rmse double, cv_mae double",
    )


def train_explicit_recommender(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole explicit job: per-user 80/20 split, fit on train, score test, error and ranking metrics.

    Writes the split, the model tables and the metrics under ``out_dir``.
    """
    out = out_dir or fresh_dir(spark, "explicit_recommender")
    split = _stratified(_valid_ratings(spark, data_dir, domain_only=True), 0.2, seed=42)
    split.write.mode("errorifexists").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = _fit_mf(train, **MF_PARAMS)
    save_mf(model, f"{out}/model", MF_PARAMS)
    preds = freeze(model.score(test.select("user_id", "item_id", "rating", "rated_at")))
    err = M.rating_error(preds).first()
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(model.mu)) ** 2))).first()[0]
    ties = ("rated_at", "rating")
    pr = M.precision_recall_at_k(preds, 10, HIGH_RATING, tie_cols=ties).first()
    nd = M.ndcg_at_k(preds, 10, HIGH_RATING, tie_cols=ties).first()
    cov = M.coverage_at_k(preds, read_table(spark, data_dir, "movies"), 10, tie_cols=ties).first()
    rows = [
        ("rmse", err["rmse"]), ("mae", err["mae"]),
        ("precision_at_10", pr["precision"]), ("recall_at_10", pr["recall"]), ("ndcg_at_10", nd["ndcg"]),
        ("coverage_at_10", cov["coverage"]),
    ]
    metrics = spark.createDataFrame(rows, "metric string, value double")
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    # The quality bar: the model must beat predicting the train mean for every test row.
    quality = spark.createDataFrame([(err["rmse"], base, err["rmse"] < base)], "rmse double, mean_baseline_rmse double, beats_baseline boolean")
    quality.write.mode("errorifexists").parquet(f"{out}/quality")
    return spark.read.parquet(f"{out}/metrics")


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save fitted rating and segment models as tables, load them back, and check they score identically."""
    out = out_dir or fresh_dir(spark, "model_roundtrip")
    ratings = _valid_ratings(spark, data_dir, domain_only=True)
    model = _fit_mf(ratings, **MF_PARAMS)
    save_mf(model, f"{out}/mf", MF_PARAMS)
    loaded = load_mf(spark, f"{out}/mf")
    pairs = ratings.select("user_id", "item_id", "rating")
    a = model.score(pairs, out_col="p0")
    both = loaded.score(a, out_col="p1")
    diff = both.agg(F.count(F.lit(1)), F.max(F.abs(F.col("p0") - F.col("p1")))).first()
    feats, scaler = _features(spark, data_dir)
    centroids, _ = _fit_segments(feats, k=30, starts=10, seed=42)
    save_segments(centroids, scaler, f"{out}/segments")
    back, scaler_back = load_segments(spark, f"{out}/segments")
    s0 = assign_segments(feats, centroids).select("user_id", F.col("segment").alias("s0"))
    s1 = assign_segments(feats, back).select("user_id", F.col("segment").alias("s1"))
    profiles = new_user_profiles(spark, data_dir)
    p0 = assign_segments(FE.encode_cold_users(profiles, scaler), centroids).select("profile_id", F.col("segment").alias("s0"))
    p1 = assign_segments(FE.encode_cold_users(profiles, scaler_back), back).select("profile_id", F.col("segment").alias("s1"))
    new_moved = p0.join(p1, "profile_id").where(~F.col("s0").eqNullSafe(F.col("s1"))).count()
    moved = s0.join(s1, "user_id").where(F.col("s0") != F.col("s1")).count()
    rows = [
        ("mf_pairs_scored", float(diff[0])), ("mf_max_abs_difference", float(diff[1] or 0.0)),
        ("mf_mu_difference", abs(model.mu - loaded.mu)), ("segment_users_moved", float(moved)),
        ("new_users_moved", float(new_moved)),
    ]
    return spark.createDataFrame(rows, "check string, value double")


# ---------------------------------------------------------------- top-N for known users

def _genre_items(movies: DataFrame, catalogue: DataFrame) -> DataFrame:
    gl = genre_list("genres")
    g = movies.select(
        "item_id", F.array(*[F.array_contains(gl, x).cast("double") for x in GENRES]).alias("genres"), F.size(gl).cast("double").alias("genre_count"),
    )
    zeros = F.array(*[F.lit(0.0)] * len(GENRES))
    return catalogue.join(g, "item_id", "left").select(
        "*", F.coalesce("genres", zeros).alias("_g"), F.coalesce("genre_count", F.lit(0.0)).alias("_c")
    ).drop("genres", "genre_count").withColumnRenamed("_g", "genres").withColumnRenamed("_c", "genre_count")


def recommend_lists(spark: SparkSession, model: MFModel, users: DataFrame, seen: DataFrame, ratings: DataFrame, movies: DataFrame, beta: float = 0.0, n: int = 10) -> DataFrame:
    """Top ``n`` unrated catalogue films per user from ``model``, optionally genre-boosted (beta > 0)."""
    u = users.select("user_id").distinct().join(model.users, "user_id", "left").fillna(0.0, ["bias"])
    items = movies.select("item_id").distinct().join(model.items, "item_id", "left").fillna(0.0, ["bias"])
    if beta <= 0:
        return bounded_top_n(u, items, seen, mf_scorer(model.mu), mf_bound(model.mu), ["bias", "factors"], ["bias", "factors"], n=n)
    pref = FE.preference_vectors(ratings, movies)
    u = u.join(pref, "user_id", "left").withColumn("pref", F.coalesce("pref", F.array(*[F.lit(0.0)] * len(GENRES))))
    items = _genre_items(movies, items)
    scorer, bound = mf_genre_boost_scorer(model.mu, beta), mf_genre_boost_bound(model.mu, beta)
    return bounded_top_n(u, items, seen, scorer, bound, ["bias", "factors", "pref"], ["bias", "factors", "genres", "genre_count"], n=n)


def rerank_hit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 hits on held-out ratings ≥ 4, plain vs genre-boosted lists, over every user with such a rating."""
    split = freeze(_stratified(_valid_ratings(spark, data_dir, domain_only=True), 0.2, seed=42))
    train = split.where(F.col("split") == "train")
    relevant = split.where((F.col("split") == "test") & (F.col("rating") >= HIGH_RATING)).select("user_id", "item_id").distinct()
    users = relevant.select("user_id").distinct()
    model = _fit_mf(train, **MF_PARAMS)
    movies = read_table(spark, data_dir, "movies")
    seen = train.select("user_id", "item_id").distinct()
    out = []
    for variant, beta in (("plain", 0.0), ("genre_boost", 0.3)):
        lists = recommend_lists(spark, model, users, seen, train, movies, beta=beta)
        hits = lists.join(relevant, ["user_id", "item_id"], "left_semi").count()
        out.append((variant, users.count(), hits))
    out.append(("difference", out[0][1], out[1][2] - out[0][2]))
    return spark.createDataFrame(out, "variant string, users long, hits long")


# ---------------------------------------------------------------- segments and cold start

def fit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 k-means segments of standardised viewer features (best of ten seeded starts), with sizes."""
    feats, _ = _features(spark, data_dir)
    centroids, _ = _fit_segments(feats, k=30, starts=10, seed=42)
    sizes = segment_sizes(assign_segments(feats, centroids))
    return centroids.join(sizes, "segment", "left").fillna(0, ["users"]).select("segment", "users", "center")


def genre_popular(ratings: DataFrame, movies: DataFrame, liked: list[str], n: int = 10, min_ratings: int = FALLBACK_MIN_RATINGS) -> DataFrame:
    """Best-rated films (≥ ``min_ratings`` ratings) in any liked genre (all films when none), mean then count."""
    films = movies.select("item_id", "title", genre_list("genres").alias("_g"))
    if liked:
        films = films.where(F.arrays_overlap("_g", F.array(*[F.lit(g) for g in liked])))
    stats = ratings.where(F.col("rating").isNotNull()).groupBy("item_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )
    ranked = films.join(stats, "item_id").where(F.col("n_ratings") >= min_ratings)
    top = ranked.orderBy(F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()).limit(n)
    w = Window.orderBy(F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "title", "mean_rating", "n_ratings")


def recommend_genre_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback list for a new user liking Comedy and Drama."""
    return genre_popular(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"), ["Comedy", "Drama"], n=10)


RECOMMEND_GENRE_POPULAR_SQL = (
    "WITH f AS (SELECT item_id, title FROM movies WHERE list_has_any(string_split(genres, '|'), ['Comedy', 'Drama'])),\n"
    "s AS (SELECT item_id, avg(CAST(rating AS DOUBLE)) AS mean_rating, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY item_id)\n"
    "SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, f.item_id) AS INTEGER) AS rank, f.item_id, title, mean_rating, n_ratings "
    "FROM f JOIN s ON f.item_id = s.item_id WHERE n_ratings >= 5 ORDER BY rank LIMIT 10"
)


def segment_item_scores(ratings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per (segment, item): mean of ratings ≥ 4 (all ratings if the segment has none ≥ 4) and their count.

    One grouped aggregation over the ratings; the hot items of a segment are
    reduced map-side before the shuffle.
    """
    r = ratings.where(F.col("rating").isNotNull()).join(assignments.select("user_id", "segment"), "user_id")
    high = F.col("rating") >= HIGH_RATING
    per = r.groupBy("segment", "item_id").agg(
        F.avg(F.when(high, F.col("rating"))).alias("_hm"), F.count_if(high).alias("_hn"),
        F.avg("rating").alias("_am"), F.count(F.lit(1)).alias("_an"),
    )
    any_high = per.groupBy("segment").agg((F.sum("_hn") > 0).alias("_has_high"))
    joined = per.join(any_high, "segment")
    return joined.select(
        "segment", "item_id",
        F.when(F.col("_has_high"), F.col("_hm")).otherwise(F.col("_am")).alias("base"),
        F.when(F.col("_has_high"), F.col("_hn")).otherwise(F.col("_an")).alias("support"),
    ).where(F.col("base").isNotNull())


def place_profiles(profiles: DataFrame, model_dir: str) -> DataFrame:
    """``profile_id, segment, distance``: the nearest saved segment of each new profile, from the tables of ``save_segments`` alone.

    So a profile gets the same answer alone, among others, or in a later session.
    Profiles without an age, occupation or known gender have neither segment nor distance.
    """
    centroids, scaler = load_segments(profiles.sparkSession, model_dir)
    placed = assign_segments(FE.encode_cold_users(profiles, scaler), centroids)
    return placed.select("profile_id", "segment", F.sqrt("distance").alias("distance"))


#: Stands for all films among the genres.
ANY_GENRE = ""


def segment_shelves(scores: DataFrame, films: DataFrame, n: int) -> DataFrame:
    """``segment, genre, item_id, title, base, support, genres``: the best ``n`` films of each segment, overall and in each genre."""
    listed = scores.join(films, "item_id").withColumn("genre", F.explode(F.array_distinct(F.concat(F.array(F.lit(ANY_GENRE)), "genres"))))
    best = Window.partitionBy("segment", "genre").orderBy(F.col("base").desc(), F.col("support").desc(), "item_id")
    return listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).drop("place")


def recommend_cold(profiles: DataFrame, centroids: DataFrame, ratings: DataFrame, assignments: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` films per encoded profile from its nearest segment, +0.5 for any liked genre.

    A film on the list is among the best ``n`` of its segment, or of a liked genre
    there: all films before it on such a shelf would stand before it on the list too.
    So only these short shelves are merged, once for each segment and set of liked genres.
    Profiles without features, or whose segment rated nothing, are left for the genre fallback.
    """
    placed = assign_segments(profiles.where("known"), centroids)
    films = movies.select("item_id", "title", genre_list("genres").alias("genres"))
    shelves = segment_shelves(segment_item_scores(ratings, assignments), films, n)
    liked = F.coalesce("liked_genres", F.array().cast("array<string>"))
    keys = placed.select("segment", "liked_genres").distinct().withColumn("genre", F.explode(F.array_distinct(F.concat(F.array(F.lit(ANY_GENRE)), liked))))
    merged = keys.join(shelves, ["segment", "genre"]).dropDuplicates(["segment", "liked_genres", "item_id"])
    boost = F.when(F.arrays_overlap("genres", liked), F.lit(LIKED_BOOST)).otherwise(F.lit(0.0))
    best = Window.partitionBy("segment", "liked_genres").orderBy(F.col("score").desc(), F.col("support").desc(), "item_id")
    ranked = merged.withColumn("score", F.col("base") + boost).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    lists = ranked.select("segment", F.col("liked_genres").alias("_liked"), "rank", "item_id", "title", "score", "support")
    same = (F.col("p.segment") == F.col("l.segment")) & F.col("p.liked_genres").eqNullSafe(F.col("l._liked"))
    return placed.alias("p").join(lists.alias("l"), same).select(
        "profile_id", F.col("rank").cast("int"), "item_id", "title", "score", F.col("support").cast("long"), "p.segment"
    )


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cold-start job: encode profiles, place them in a segment, ten films each; genre fallback otherwise."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    feats, scaler = _features(spark, data_dir)
    centroids, _ = _fit_segments(feats, k=30, starts=10, seed=42)
    assignments = assign_segments(feats, centroids)
    profiles = FE.encode_cold_users(new_user_profiles(spark, data_dir), scaler)
    seg = recommend_cold(profiles, centroids, ratings, assignments, movies).withColumn("source", F.lit("segment"))
    served = seg.select("profile_id").distinct()
    rest = profiles.join(served, "profile_id", "left_anti").select("profile_id", "liked_genres")
    fb = genre_fallback_lists(ratings, movies, rest.select("liked_genres").distinct(), n=10)
    out = seg.select("profile_id", "rank", "item_id", "title", "score", "source")
    return out.unionByName(
        rest.join(fb, "liked_genres").select(
            "profile_id", "rank", "item_id", "title", F.col("mean_rating").alias("score"), F.lit("genre_fallback").alias("source")
        )
    )


def genre_fallback_lists(ratings: DataFrame, movies: DataFrame, liked_sets: DataFrame, n: int = 10) -> DataFrame:
    """:func:`genre_popular` for every distinct liked-genre set at once.

    Sets are exploded to genres and equi-joined with the films' genres; the
    empty set (all films qualify) is handled as its own small branch.
    """
    stats = ratings.where(F.col("rating").isNotNull()).groupBy("item_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    ).where(F.col("n_ratings") >= FALLBACK_MIN_RATINGS)
    films = movies.select("item_id", "title", F.explode(genre_list("genres")).alias("genre"))
    sets = liked_sets.select(F.coalesce("liked_genres", F.array().cast("array<string>")).alias("liked_genres")).distinct()
    by_genre = sets.where(F.size("liked_genres") > 0).select("liked_genres", F.explode("liked_genres").alias("genre"))
    cand = by_genre.join(films, "genre").select("liked_genres", "item_id", "title").distinct()
    if sets.where(F.size("liked_genres") == 0).limit(1).count():
        cand = cand.unionByName(movies.select(F.array().cast("array<string>").alias("liked_genres"), "item_id", "title"))
    ranked = cand.join(stats, "item_id")
    w = Window.partitionBy("liked_genres").orderBy(F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def recommend_cold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films per new-user profile from the ratings of its nearest k-means segment."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    feats, scaler = _features(spark, data_dir)
    centroids, _ = _fit_segments(feats, k=30, starts=10, seed=42)
    profiles = FE.encode_cold_users(new_user_profiles(spark, data_dir), scaler)
    return recommend_cold(profiles, centroids, ratings, assign_segments(feats, centroids), movies)


def fit_implicit_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same factorisation fitted to 0/1 labels: core positives plus four sampled negatives each."""
    from recolab.operators import sampling
    from recolab.operators.interactions import core_positives
    from recolab.sources.tables import reviews_table

    core = core_positives(reviews_table(spark, data_dir))
    data = sampling.sample_negatives(core, sampling.UniformItems(core), core, n_neg=4, seed=42)
    model = _fit_mf(data.select("user_id", "item_id", F.col("label").alias("rating")), rank=16, max_iter=10, reg=0.1, bias_reg=2.0)
    return _model_table(model)

