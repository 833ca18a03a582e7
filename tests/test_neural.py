"""Neural rankers: exact losses, finite-difference gradients, and learning a planted structure."""

from __future__ import annotations

import numpy as np
import pytest


def _planted(spark):
    # made-up interactions: four user groups, each preferring its own quarter of the items
    rows = []
    rng = np.random.default_rng(7)
    for u in range(80):
        group = u % 4
        for _ in range(12):
            own = rng.random() < 0.9
            item = int(rng.integers(0, 10)) + 10 * (group if own else int(rng.integers(0, 4)))
            rows.append((u, item))
    return spark.createDataFrame(rows, "user_idx long, item_idx long").distinct()


def test_rows_of_an_epoch_are_drawn_once_for_all_rankers(spark):
    from recolab.plans.neural import EpochRows, side_by_side

    drawn, shared = [], EpochRows()

    def draw():
        drawn.append(1)
        return spark.range(3)

    found = side_by_side([lambda n=n: (n, shared.get(("bce", 0), draw).count()) for n in range(4)])
    assert found == [(n, 3) for n in range(4)] and len(drawn) == 1
