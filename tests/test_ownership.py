"""Similar items, lists from ownership and the popularity backtest on small made-up rows."""

from __future__ import annotations

import datetime
import json
import random
from recolab.plans.backtest import backtest_popularity_lists
from recolab.session import freeze


def _owned(spark, libraries):
    return freeze(spark.createDataFrame([(u, i) for u, items in libraries.items() for i in items], "user_id string, item_id string"))


def _month(m):
    return datetime.date(2015, m, 1)


def test_later_months_never_change_a_backtest(spark):
    rows = [(u, f"g{(u * k) % 23}", _month(1 + (u + k) % 9)) for u in range(1, 40) for k in range(1, 7)]
    first = {(u, i): m for u, i, m in sorted(rows, key=lambda r: r[2], reverse=True)}
    likes = spark.createDataFrame([(u, i, m) for (u, i), m in first.items()], "user_id int, item_id string, month date")
    whole = {r.month: r for r in backtest_popularity_lists(likes, n=3).collect()}
    cut = {r.month: r for r in backtest_popularity_lists(likes.where("month < '2015-06-01'"), n=3).collect()}
    assert set(cut) == {_month(m) for m in range(2, 6)} and all(whole[m] == r for m, r in cut.items())
    assert sum(r.hits for r in whole.values()) > 0


def test_backtest_without_likes(spark):
    assert backtest_popularity_lists(spark.createDataFrame([], "user_id int, item_id string, month date")).count() == 0
