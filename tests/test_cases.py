"""Small hand-worked cases, each with rows built here (odd ones included)."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from recolab.functions import text as T
from recolab.functions.tokens import clean_list_columns, merged_tokens
from recolab.operators import metrics as M
from recolab.operators import profiling as P
from recolab.operators import sampling as S
from recolab.operators.indexing import dense_index
from recolab.operators.interactions import confidence_weights, k_core
from recolab.operators.splits import leave_one_out, stratified_split


def test_price_texts(spark):
    df = spark.createDataFrame([("$1,299.50",), ("Free To Play",), ("",), ("Demo",), (None,), (" FREE ",), ("1d",), (".99",), ("5.",), ("-3.5",)], "price string")
    got = [r[0] for r in df.select(T.price_numeric("price")).collect()]
    assert got == [1299.5, 0.0, 0.0, None, None, 0.0, None, None, None, -3.5]
    free = [r[0] for r in df.select(T.is_free(T.price_numeric("price"))).collect()]
    assert free == [False, True, True, False, False, True, False, False, False, False]


def test_list_texts(spark):
    df = spark.createDataFrame([("['A', 'B']",), ("nan",), ("{'a': 1}",), (None,), ('["x", "y"]',)], "genres string")
    got = [r[0] for r in clean_list_columns(df, ["genres"]).collect()]
    assert got == [["A", "B"], [], [], [], ["x", "y"]]


def test_posted_dates(spark):
    df = spark.createDataFrame([("Posted November 5, 2011.",), ("Posted May 20.",), ("",), (None,)], "posted string")
    got = [r[0] for r in df.select(T.posted_date("posted")).collect()]
    assert got == [datetime.date(2011, 11, 5), None, None, None]


def test_helpful_votes(spark):
    df = spark.createDataFrame([("15 of 20 people",), ("No ratings yet",), ("1,234 people",), (None,)], "helpful string")
    assert [r[0] for r in df.select(T.first_digit_run("helpful")).collect()] == [15, 0, 1, 0]


def test_release_years(spark):
    df = spark.createDataFrame([("2014-10-05",), ("Oct 2014",), ("Oct 05, 2014",), ("Soon..",), (None,), ("2014-02-30",)], "d string")
    assert [r[0] for r in df.select(T.release_year("d")).collect()] == [2014, 2014, 2014, None, None, None]


def test_tokens_are_unescaped_and_distinct(spark):
    df = spark.createDataFrame([(["A &amp; B"], ["A & B", " C ", ""], None)], "genres array<string>, tags array<string>, specs array<string>")
    assert df.select(merged_tokens("genres", "tags", "specs")).first()[0] == ["A & B", "C"]


def _edges(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "z")]
    return spark.createDataFrame(rows, "user_id string, item_id string")


def test_k_core_is_iterative(spark):
    assert k_core(_edges(spark), 2, 2).count() == 4


def test_one_pass_thresholds_keep_more(spark):
    e = _edges(spark)
    u = e.groupBy("user_id").count().where("count >= 2").select("user_id")
    i = e.groupBy("item_id").count().where("count >= 2").select("item_id")
    assert e.join(u, "user_id", "left_semi").join(i, "item_id", "left_semi").count() == 5


def test_confidence_weights(spark):
    labelled = spark.createDataFrame([("u", "a", 1.0), ("u", "b", 1.0), ("u", "c", 0.0)], "user_id string, item_id string, label double")
    owned = spark.createDataFrame([("u", "a", 60), ("u", "a", 30), ("u", "c", 600)], "user_id string, item_id string, playtime_forever long")
    got = {r["item_id"]: r["confidence"] for r in confidence_weights(labelled, owned, alpha=1.0).collect()}
    assert got["a"] == pytest.approx(1 + math.log(2), abs=1e-6)
    assert got["b"] == 1.0 and got["c"] == 1.0


def test_iqr_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = P.iqr_outliers(df, F.col("x"), "x").first()
    assert (r["q1"], r["q3"], r["lower"], r["upper"], r["n_outliers"]) == (1.75, 4.75, -2.75, 9.25, 1)


def test_selected_quantiles_equal_percentile(spark):
    draw = random.Random(4)
    rows = [("heavy", draw.paretovariate(0.3)) for _ in range(3000)] + [("few", float(draw.randrange(4))) for _ in range(501)]
    rows += [("one", -2.5), ("one", None), ("none", None), ("wide", -1e300), ("wide", 0.0), ("wide", 5e-324), ("wide", 1e300)]
    values = spark.createDataFrame(rows, "metric string, v double")
    found = {r.metric: tuple(r)[1:] for r in P.quantiles_by_selection(values, ps=(0.01, 0.5, 0.99), bins=16).collect()}
    wanted = values.groupBy("metric").agg(*[F.percentile("v", p) for p in (0.01, 0.5, 0.99)], F.max("v")).where("metric != 'none'").collect()
    assert found == {r[0]: tuple(r)[1:] for r in wanted}


def test_average_rank_in_group(spark):
    df = spark.createDataFrame([("g", 10.0), ("g", 20.0), ("g", 20.0), ("g", 30.0), ("g", None)], "g string, v double")
    got = sorted((r["v"] is None, r["pct"]) for r in P.average_rank_in_group(df, "g", "v").collect())
    assert [p for _, p in got] == [0.25, 0.625, 0.625, 1.0, None]


def test_stratified_sizes_round_half_to_even(spark):
    rows = [(u, i, 3.0, i) for u, n in ((1, 1), (2, 3), (3, 5), (4, 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at long")
    got = dict(stratified_split(df, 0.5).where("split = 'test'").groupBy("user_id").count().collect())
    assert [got.get(u, 0) for u in (1, 2, 3, 4)] == [0, 2, 2, 4]


def test_leave_one_out_order(spark):
    rows = [
        ("u", "p", None, 1.0, 0), ("u", "q", datetime.date(2015, 1, 1), 1.0, 1),
        ("u", "r", datetime.date(2015, 2, 1), 1.0, 2), ("u", "s", datetime.date(2015, 3, 1), 0.0, 3),
    ]
    df = spark.createDataFrame(rows, "user_id string, item_id string, posted_date date, label double, row_id long")
    got = {r["item_id"]: r["split"] for r in leave_one_out(df).collect()}
    assert got == {"r": "test", "q": "validation", "p": "train", "s": "train"}


def test_sampler_stops_for_a_user_who_has_seen_everything(spark):
    pos = spark.createDataFrame([(0, "u", "a"), (1, "u", "b")], "row_id long, user_id string, item_id string")
    out = S.sample_negatives(pos, S.UniformItems(pos), pos, n_neg=4, seed=1, max_attempts=10)
    assert out.where("label = 0").count() == 0 and out.count() == 2


def test_dense_index_sorts_text(spark):
    df = spark.createDataFrame([("2",), ("10",), ("2",), (None,)], "item_id string")
    assert dict(dense_index(df, "item_id").collect()) == {"10": 0, "2": 1}


def _preds(spark):
    # true ratings 5, 2, 4 in predicted order
    return spark.createDataFrame([(1, 1, 5.0, 0.9), (1, 2, 2.0, 0.8), (1, 3, 4.0, 0.7)], "user_id long, item_id long, rating double, prediction double")


@pytest.mark.parametrize("k, precision, recall, ndcg", [(2, 0.5, 0.5, 0.613147), (10, 0.2, 1.0, 0.919721)])
def test_ranking_metrics(spark, k, precision, recall, ndcg):
    pr = M.precision_recall_at_k(_preds(spark), k, 4.0).first()
    nd = M.ndcg_at_k(_preds(spark), k, 4.0).first()
    assert pr["precision"] == pytest.approx(precision) and pr["recall"] == pytest.approx(recall)
    assert nd["ndcg"] == pytest.approx(ndcg, abs=1e-6)


def test_coverage_breaks_ties_by_text_descending(spark):
    preds = spark.createDataFrame([(1, 9, 3.0, 1.0), (1, 10, 3.0, 1.0)], "user_id long, item_id long, rating double, prediction double")
    cat = spark.createDataFrame([(9,), (10,)], "item_id long")
    assert M.coverage_at_k(preds, cat, 1).first()["coverage"] == 0.5


def test_loo_metrics_from_rank(spark):
    ranks = spark.createDataFrame([("u", 3)], "user_id string, rank int")
    r = M.loo_metrics_from_ranks(ranks, (5,)).first()
    assert (r["hit"], r["ndcg"], r["precision"]) == (1.0, 0.5, 0.2)
