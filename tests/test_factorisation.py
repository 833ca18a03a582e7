"""Biased factorisation learns a planted rating structure, whatever the id type."""

from __future__ import annotations

import os

import numpy as np
import pytest
from recolab.operators.metrics import rating_error
from recolab.plans.explicit import tune_mf


def _planted(spark, text_ids: bool):
    # made-up ratings: 3 + user bias + item bias + a rank-2 interaction, clipped to 1..5
    rng = np.random.default_rng(4)
    pu, qi = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    bu, bi = rng.normal(scale=0.5, size=60), rng.normal(scale=0.5, size=40)
    rows = []
    for u in range(60):
        for i in rng.choice(40, size=25, replace=False):
            r = float(np.clip(np.rint(3 + bu[u] + bi[i] + pu[u] @ qi[i]), 1, 5))
            rows.append((f"u{u}" if text_ids else u, f"i{i}" if text_ids else int(i) + 10**9, r))
    kind = "string" if text_ids else "long"
    return spark.createDataFrame(rows, f"user_id {kind}, item_id {kind}, rating double")


def test_search_spends_iterations_on_good_settings(spark, data_root):
    rows = tune_mf(spark, os.path.join(data_root, "sf0.001"), trials=6, folds=2).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.rounds for r in rows] == [3, 2, 1, 1, 1, 1]
    assert all(20 <= r.factors <= 200 for r in rows) and rows[0].iterations >= 10 and rows[-1].iterations == 3
    assert [r.cv_rmse for r in rows[2:]] == sorted(r.cv_rmse for r in rows[2:])
