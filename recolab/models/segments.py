"""User segments: k-means on standardised user features, and nearest-centroid assignment."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions.hashing import seeded_hash
from recolab.operators.features import Standardiser
from recolab.session import freeze

#: Steps into which a feature's unit is cut, and where features end, so that squared distances are exact in a double.
STEPS, LARGEST = 1 << 16, 64.0
#: Users among whom the starting points are drawn.
SAMPLE = 10_000
#: A run ends when none of its centres moves by more than this in any feature.
TOLERANCE = 1e-3

# Centroid tables up to this many values (k × dimensions) are inlined into the assignment expression.
MAX_INLINE_CENTROID_VALUES = 200_000


def _first_centres(points: DataFrame, k: int, starts: int, seed: int) -> list[np.ndarray]:
    """For each start, up to ``k`` different points that lie far apart, drawn from those with the lowest hashes."""
    drawn = points.orderBy(seeded_hash(seed, "user_id"), "user_id").limit(SAMPLE).select("point").collect()
    sample = np.array([r["point"] for r in drawn], np.float64).reshape(len(drawn), len(drawn[0]["point"]) if drawn else 0)
    out = []
    for start in range(starts):
        draw = np.random.default_rng([seed, start])
        chosen, away = [], np.ones(len(sample))
        while len(chosen) < k and away.any():
            chosen.append(sample[np.searchsorted(np.cumsum(away), draw.random() * away.sum(), "right").clip(max=len(sample) - 1)])
            gap = ((sample - chosen[-1]) ** 2).sum(axis=1)
            away = gap if len(chosen) == 1 else np.minimum(away, gap)
        out.append(np.array(chosen).reshape(len(chosen), sample.shape[1]))
    return out


def _sum_up(centres: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``start, cell, total``: the points nearest to each centre added up, with their number and their squared distances."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {s: np.zeros((len(c), c.shape[1] + 2), np.int64) for s, c in centres.items()}
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
            for s, own in centres.items():
                away = (points**2).sum(axis=1)[:, None] + (own**2).sum(axis=1) - 2 * (points @ own.T)
                nearest = away.argmin(axis=1)
                np.add.at(totals[s], nearest, np.column_stack([points, np.ones(len(points)), away.min(axis=1) // STEPS]).astype(np.int64))
        for s, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, s)), pa.array(np.arange(total.size)), pa.array(total.ravel())], ["start", "cell", "total"])

    return sum_up


def fit_segments(features: DataFrame, k: int = 30, starts: int = 10, seed: int = 42, max_iter: int = 50) -> tuple[DataFrame, DataFrame]:
    """K-means over ``user_id, features``: the best of ``starts`` runs, by the squared distances of all users.

    Features are cut into steps of 1/65536 and everything is added up in whole numbers, and the
    starting points are drawn by hashes of the user ids.  So the same users give the
    same segments, however they are partitioned.  One pass over the users moves the
    centres of all runs that are still moving.  With fewer than ``k`` different points there
    are fewer segments.  Users without features are left out.  Returns
    ``(centroids(segment, center), runs(start, seed, cost))``.
    """
    spark = features.sparkSession
    whole = F.transform("features", lambda x: F.round(F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)) * STEPS).cast("long"))
    points = freeze(features.where(F.col("features").isNotNull()).select("user_id", whole.alias("point")))
    centres = dict(enumerate(_first_centres(points, k, starts, seed)))
    moving, costs = {s: c for s, c in centres.items() if len(c)}, {}
    for _ in range(max_iter):
        if not moving:
            break
        totals = {s: np.zeros((len(c), c.shape[1] + 2), np.int64) for s, c in moving.items()}
        summed = points.select("point").mapInArrow(_sum_up(moving), "start long, cell long, total long").groupBy("start", "cell").agg(F.sum("total"))
        for start, cell, total in summed.collect():
            totals[start].flat[cell] = total
        for s, total in totals.items():
            count = total[:, -2:-1]
            moved = np.where(count > 0, np.round(total[:, :-2] / np.maximum(count, 1)), centres[s])
            costs[s] = float(total[:, -1].sum()) / STEPS
            if np.abs(moved - centres[s]).max() <= STEPS * TOLERANCE:
                del moving[s]
            else:
                moving[s] = moved
            centres[s] = moved
    best = min(costs, key=lambda s: (costs[s], s), default=None)
    found = [] if best is None else [(n, (c / STEPS).tolist()) for n, c in enumerate(centres[best])]
    runs = [(s, seed, cost) for s, cost in sorted(costs.items())]
    return spark.createDataFrame(found, "segment int, center array<double>"), spark.createDataFrame(runs, "start int, seed int, cost double")


def _centroid_literal(centroids: DataFrame) -> tuple[Column, int]:
    rows = centroids.orderBy("segment").collect()
    size = sum(len(r["center"]) for r in rows)
    if size > MAX_INLINE_CENTROID_VALUES:
        raise ValueError(f"{size} centroid values exceed the inline bound {MAX_INLINE_CENTROID_VALUES}")
    ids = [int(r["segment"]) for r in rows]
    arr = F.array(*[F.struct(F.lit(i).alias("segment"), F.array(*[F.lit(float(x)) for x in r["center"]]).alias("center")) for i, r in zip(ids, rows)])
    return arr, len(rows)


def assign_segments(features: DataFrame, centroids: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``segment`` (nearest centroid, ties to the smaller id) and its squared ``distance``.

    The k centroids (a size-checked, parameter-bounded table) are inlined as a
    literal, so assignment is a map-side projection with no join.
    """
    arr, _ = _centroid_literal(centroids)
    x = F.col(features_col)
    dists = F.transform(
        arr,
        lambda c: F.struct(
            F.aggregate(F.zip_with(x, c["center"], lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v).alias("d"),
            c["segment"].alias("segment"),
        ),
    )
    best = F.array_min(dists)
    return features.withColumn("_best", F.when(x.isNotNull(), best)).select(
        "*", F.col("_best.segment").cast("int").alias("segment"), F.col("_best.d").alias("distance")
    ).drop("_best")


def segment_sizes(assigned: DataFrame) -> DataFrame:
    """Users per segment, with the smallest, largest and mean size repeated on every row."""
    sizes = assigned.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    stats = sizes.agg(F.min("users"), F.max("users"), F.avg("users")).first()
    return sizes.select(
        "segment", "users", F.lit(stats[0]).cast("long").alias("min_size"), F.lit(stats[1]).cast("long").alias("max_size"),
        F.lit(stats[2]).cast("double").alias("mean_size"),
    )


def save_segments(centroids: DataFrame, scaler: Standardiser, path: str) -> None:
    """Write the centroids and the feature scaler, which together place a new user."""
    centroids.write.mode("errorifexists").parquet(f"{path}/centroids")
    scaler_rows = centroids.sparkSession.createDataFrame(scaler.rows(), "dim int, feature string, mean double, std double")
    scaler_rows.write.mode("errorifexists").parquet(f"{path}/scaler")


def load_segments(spark: SparkSession, path: str) -> tuple[DataFrame, Standardiser]:
    """The centroids and the scaler that ``save_segments`` wrote."""
    rows = spark.read.parquet(f"{path}/scaler").orderBy("dim").collect()
    return spark.read.parquet(f"{path}/centroids"), Standardiser([r["mean"] for r in rows], [r["std"] for r in rows])
