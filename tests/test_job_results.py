"""Jobs whose rows are drawn or fitted: what must hold for every draw, and what can be computed another way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle_util import duck_rows
from recolab.plans import explicit, implicit, ingest, neural, profiling
from recolab.plans.cleaning import flatten_reviews
from recolab.plans.profiling import CORRELATION_MATRIX_SQL
from recolab.sources.tables import read_table


def test_point_biserial_agrees_with_the_correlation_of_all_reviews(spark, sf001):
    sql = CORRELATION_MATRIX_SQL.replace("feats AS (", "feats AS (SELECT * FROM (").replace("FROM ranked)", "FROM ranked) WHERE label IS NOT NULL)")
    wanted = {r[1]: r[2:] for r in duck_rows(sql, sf001)[1] if r[0] == "label"}
    found = {r.feature: r for r in profiling.point_biserial(spark, sf001).collect()}
    assert set(found) == {"log_playtime", "review_len", "helpful_votes"}
    for name, row in found.items():
        n, r = wanted[name]
        assert (row.n, row.r) == (n, pytest.approx(r)) and row.t == pytest.approx(r * ((n - 2) / (1 - r * r)) ** 0.5)


@pytest.mark.parametrize("t, df, p", [(2.228, 10, 0.05), (1.96, 10**6, 0.05), (-2.845, 20, 0.01), (0.0, 5, 1.0)])
def test_tail_probabilities_match_printed_tables(t, df, p):
    assert profiling.t_two_sided_p(t, df) == pytest.approx(p, rel=2e-3)


def test_sampled_candidates_are_unseen(spark, sf001):
    split = implicit.leave_one_out(spark, sf001)
    drawn = implicit.sampled_candidates(spark, sf001)
    per_user = drawn.groupBy("user_id").agg(F.count_if("is_target").alias("targets"), F.count_if(~F.col("is_target")).alias("draws"))
    assert {(r.targets, r.draws) for r in per_user.collect()} == {(1, 99)}
    assert drawn.where(~F.col("is_target")).join(split, ["user_id", "item_id"]).count() == 0
    targets = drawn.where("is_target").select("user_id", "item_id")
    assert targets.exceptAll(split.where("split = 'test'").select("user_id", "item_id")).count() == 0


def test_sampled_users_are_distinct_raters(spark, sf001):
    users = explicit.sample_users(spark, sf001)
    again = explicit.sample_users(spark, sf001)
    assert users.distinct().count() == 50 and users.exceptAll(again).count() == 0
    assert users.join(read_table(spark, sf001, "ratings"), "user_id", "left_anti").count() == 0


def test_preview_and_cache_hold_the_flattened_reviews(spark, sf001):
    whole = flatten_reviews(spark, sf001)
    cached = ingest.parquet_cache(spark, sf001).select(whole.columns)
    assert cached.exceptAll(whole).count() == 0 and cached.count() == whole.count()
    preview = ingest.preview_source(spark, sf001, n=5)
    assert preview.exceptAll(whole).count() == 0 and 0 < preview.select("user_id").distinct().count() <= 5


def test_cross_validation_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = explicit.cross_validate_mf(spark, folder, k=2).collect()
    folds = [r for r in rows if r.fold >= 0]
    spread = duck_rows("SELECT stddev_pop(rating), count(*) FROM ratings WHERE rating BETWEEN 1 AND 5", folder)[1][0]
    assert sum(r.n for r in folds) == spread[1] and max(r.rmse for r in folds) < spread[0]
    assert next(r.rmse for r in rows if r.fold == -1) == pytest.approx(sum(r.rmse for r in folds) / 2)


def test_sampled_metrics_grow_with_the_list(spark, sf001):
    rows = sorted(neural.sampled_loo_metrics(spark, sf001).collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == [5, 10, 20] and len({r.users for r in rows}) == 1
    assert 0 < rows[0].hit <= rows[1].hit <= rows[2].hit <= 1 and all(r.precision == pytest.approx(r.hit / r.k) for r in rows)


def test_implicit_factors_prefer_reviewed_games(spark, sf001):
    model = {(r.entity, r.id): r for r in explicit.fit_implicit_mf(spark, sf001).collect()}
    core = [(r.user_id, r.item_id) for r in implicit.k_core(spark, sf001).collect()]
    mean = model["global", None].bias

    def score(user, item):
        u, i = model["user", user], model["item", item]
        return mean + u.bias + i.bias + sum(a * b for a, b in zip(u.factors, i.factors, strict=True))

    games = sorted({i for _, i in core})
    liked = sum(score(u, i) for u, i in core) / len(core)
    others = [score(u, games[k % len(games)]) for k, (u, _) in enumerate(core) if (u, games[k % len(games)]) not in set(core)]
    assert liked > sum(others) / len(others)


def test_reranking_counts_hits_of_both_lists(spark, sf001):
    rows = {r.variant: r for r in explicit.rerank_hit_comparison(spark, sf001).collect()}
    assert rows["difference"].hits == rows["genre_boost"].hits - rows["plain"].hits
    assert 0 < rows["plain"].hits <= 10 * rows["plain"].users
