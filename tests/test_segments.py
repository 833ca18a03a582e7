"""Segments: saved models place users as before, and few users give few segments."""

from __future__ import annotations

import numpy as np
import pytest

from recolab.models.segments import assign_segments, fit_segments, load_segments, save_segments
from recolab.operators.features import RAW_FEATURES, Standardiser, encode_cold_users


def test_a_reloaded_model_places_new_users_alike(spark, tmp_path):
    # made-up profiles of new users
    profiles = spark.createDataFrame(
        [(1, 18, "F", 4, ["Comedy"]), (2, 56, "M", 1, []), (3, 35, None, 7, ["Drama"])],
        "profile_id int, age_code int, gender string, occupation_code int, liked_genres array<string>",
    )
    size = len(RAW_FEATURES)
    scaler = Standardiser([30.0] + [0.5] * (size - 1), [12.5, 0.25] + [1.5] * (size - 3) + [0.0])
    centroids = spark.createDataFrame([(0, [-1.0] * size), (1, [2.0] + [0.0] * (size - 1))], "segment int, center array<double>")
    save_segments(centroids, scaler, f"{tmp_path}/model")
    back, scaler_back = load_segments(spark, f"{tmp_path}/model")
    assert scaler_back == scaler

    def placed(c, s):
        return {r.profile_id: r.segment for r in assign_segments(encode_cold_users(profiles, s), c).collect()}

    assert placed(back, scaler_back) == placed(centroids, scaler)
    assert placed(back, scaler_back)[2] == 1 and placed(back, scaler_back)[3] is None


def test_segments_do_not_depend_on_partitions(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (3.0 * draw.normal(size=21).round() + 0.1 * draw.normal(size=21)).tolist()) for i in range(400)]
    users = spark.createDataFrame(rows, "user_id int, features array<double>")

    def fitted(parts):
        centroids, runs = fit_segments(users.repartition(parts), k=6, starts=3)
        return [r.center for r in centroids.orderBy("segment").collect()], [r.cost for r in runs.orderBy("start").collect()]

    centres, costs = fitted(1)
    assert (centres, costs) == fitted(50)
    away = ((np.array([f for _, f in rows])[:, None] - np.array(centres)) ** 2).sum(axis=2)
    assert min(costs) == pytest.approx(away.min(axis=1).sum(), rel=1e-3)
    means = [np.mean([f for (_, f), n in zip(rows, away.argmin(axis=1), strict=True) if n == s], axis=0) for s in range(6)]
    assert np.allclose(means, centres, atol=1e-3)


def test_fewer_users_than_segments_with_all_features(spark):
    size = len(RAW_FEATURES)
    users = spark.createDataFrame([(i, [float(i * d % 7) for d in range(size)]) for i in range(20)], "user_id int, features array<double>")
    centroids, _ = fit_segments(users, k=30)
    assert centroids.count() == 7 and {r.distance for r in assign_segments(users, centroids).collect()} == {0.0}
    assert fit_segments(users.limit(0))[0].count() == 0


def test_fewer_users_than_segments(spark):
    users = spark.createDataFrame([(1, [0.0, 0.0]), (2, [5.0, 5.0]), (3, [5.0, 5.0]), (4, None)], "user_id int, features array<double>")
    centroids, _ = fit_segments(users, k=5, starts=2)
    assert {tuple(r.center) for r in centroids.collect()} == {(0.0, 0.0), (5.0, 5.0)}
    assert {r.user_id: r.distance for r in assign_segments(users, centroids).collect()} == {1: 0.0, 2: 0.0, 3: 0.0, 4: None}
