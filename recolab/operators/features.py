"""User features for the explicit data: genre preferences and standardised demographic vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolab.functions.codes import GENRES, gender_code, genre_list
from recolab.session import freeze

RAW_FEATURES = ["age_code", "gender_code", "occupation_code"] + [f"pref_{g}" for g in GENRES]
LIKED_SCORE = 5.0


def rated_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, genre, rating``: each non-null rating of a catalogued film, once per genre of the film."""
    r = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    films = movies.select("item_id", F.explode(genre_list("genres")).alias("genre"))
    return r.join(films, "item_id").select("user_id", "genre", "rating")


def genre_preference(ratings: DataFrame, movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``user_id, genre, preference``: mean rating per user and genre, 0.0 where unrated.

    Every user with a rating of a catalogued film gets one row per genre of
    ``genres`` (the genre list is fanned out with ``explode``, not a join).
    """
    per = rated_genres(ratings, movies).groupBy("user_id", "genre").agg(F.avg("rating").alias("_p"))
    users = per.select("user_id").distinct()
    grid = users.select("user_id", F.explode(F.array(*[F.lit(g) for g in genres])).alias("genre"))
    return grid.join(per, ["user_id", "genre"], "left").select("user_id", "genre", F.coalesce("_p", F.lit(0.0)).alias("preference"))


def preference_vectors(ratings: DataFrame, movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``user_id, pref array<double>``: genre preferences in ``genres`` order (0 where unrated)."""
    per = rated_genres(ratings, movies).where(F.col("genre").isin(*genres))
    wide = per.groupBy("user_id").pivot("genre", genres).agg(F.avg("rating"))
    return wide.select("user_id", F.array(*[F.coalesce(F.col(f"`{g}`"), F.lit(0.0)) for g in genres]).alias("pref"))


@dataclass
class Standardiser:
    """Per-feature mean and population std; a constant feature is only shifted."""

    means: list[float]
    stds: list[float]

    def apply(self, raw: Column) -> Column:
        parts = []
        for d, (m, s) in enumerate(zip(self.means, self.stds)):
            x = raw[d]
            parts.append((x - F.lit(m)) / F.lit(s or 1.0))
        return F.array(*parts)

    def rows(self) -> list[tuple[int, str, float, float]]:
        return [(d, RAW_FEATURES[d] if d < len(RAW_FEATURES) else str(d), m, s) for d, (m, s) in enumerate(zip(self.means, self.stds))]


def raw_user_features(viewers: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, raw array<double>``: age, gender (F 0, M 1), occupation, then 18 genre preferences."""
    pref = preference_vectors(ratings, movies)
    joined = viewers.join(pref, "user_id", "left")
    pref_or_zero = F.coalesce(F.col("pref"), F.array(*[F.lit(0.0)] * len(GENRES)))
    demo = F.array(F.col("age_code").cast("double"), gender_code("gender").cast("double"), F.col("occupation_code").cast("double"))
    return joined.select("user_id", F.concat(demo, pref_or_zero).alias("raw"))


def fit_standardiser(raw: DataFrame, dims: int = len(RAW_FEATURES)) -> Standardiser:
    """One aggregation of 2·dims scalars over all users."""
    aggs = []
    for d in range(dims):
        aggs += [F.avg(F.col("raw")[d]).alias(f"m{d}"), F.stddev_pop(F.col("raw")[d]).alias(f"s{d}")]
    row = raw.agg(*aggs).first()
    return Standardiser([row[f"m{d}"] or 0.0 for d in range(dims)], [row[f"s{d}"] or 0.0 for d in range(dims)])


def user_features(viewers: DataFrame, ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, Standardiser]:
    """``user_id, features``: the 21 raw features z-scored over all viewers, and the fitted statistics.

    The raw table (one row per viewer) is checkpointed: fitting the statistics
    and applying them would otherwise each aggregate the whole rating table.
    """
    raw = freeze(raw_user_features(viewers, ratings, movies))
    scaler = fit_standardiser(raw)
    return raw.select("user_id", scaler.apply(F.col("raw")).alias("features")), scaler


def encode_cold_users(profiles: DataFrame, scaler: Standardiser) -> DataFrame:
    """New-user profiles -> the known users' standardised space.

    ``profiles`` holds ``profile_id, age_code, gender, occupation_code, liked_genres``.
    Liked genres score 5, others 0; unknown genre names are ignored.  A
    profile with an unknown gender gets null features (``known`` false), so
    one bad profile does not fail the batch.
    """
    liked = F.coalesce(F.col("liked_genres"), F.array().cast("array<string>"))
    prefs = [F.when(F.array_contains(liked, g), F.lit(LIKED_SCORE)).otherwise(F.lit(0.0)) for g in GENRES]
    g = gender_code("gender").cast("double")
    raw = F.array(F.col("age_code").cast("double"), g, F.col("occupation_code").cast("double"), *prefs)
    known = g.isNotNull() & F.col("age_code").isNotNull() & F.col("occupation_code").isNotNull()
    return profiles.select(
        "*", known.alias("known"), F.when(known, scaler.apply(raw)).alias("features")
    )
