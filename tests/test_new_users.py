"""The cold-start backtest against lists made in SQL."""

from __future__ import annotations

import os

import pytest

from oracle_util import duck_rows
from recolab.plans.backtest import NEW_USER_HITS_SQL, backtest_new_users


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hits_match_lists_made_in_sql(spark, data_root, name, tmp_path):
    folder = os.path.join(data_root, name)
    if not os.path.exists(os.path.join(folder, "signups.parquet")):
        pytest.skip("no sign-ups here")
    found = backtest_new_users(spark, folder, f"{tmp_path}/out").collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(duck_rows(NEW_USER_HITS_SQL, folder)[1])
    assert found and all(0 <= r.segment_hits <= min(10, r.likes) for r in found)
    report = {r.method: r for r in spark.read.parquet(f"{tmp_path}/out/report").collect()}
    assert report["genre_hits"].precision == pytest.approx(sum(r.genre_hits for r in found) / len(found) / 10)
