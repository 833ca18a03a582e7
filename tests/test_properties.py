"""Laws of the splits, samplers and indices that hold whatever the seed or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from recolab.operators import sampling as S
from recolab.operators.indexing import dense_index
from recolab.operators.interactions import core_positives
from recolab.operators.splits import kfold_split, leave_one_out, stratified_split
from recolab.sources.tables import read_table, reviews_table


def _ratings(spark, sf001):
    return read_table(spark, sf001, "ratings").where("rating IS NOT NULL").select(
        "user_id", "item_id", F.col("rating").cast("double").alias("rating"), "rated_at"
    )


def test_stratified_split_is_exact_and_repeatable(spark, sf001):
    r = _ratings(spark, sf001)
    a = stratified_split(r, 0.2, seed=7)
    per_user = a.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t"))
    bad = per_user.where(F.col("t") != F.bround(F.col("n") * 0.2, 0)).count()
    assert bad == 0 and a.count() == r.count()
    b = stratified_split(r.repartition(3), 0.2, seed=7)
    key = ["user_id", "item_id", "rated_at", "rating", "split"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0


def test_kfold_sizes_differ_by_at_most_one(spark, sf001):
    r = _ratings(spark, sf001)
    sizes = [row["count"] for row in kfold_split(r, 5, seed=3).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == r.count()


def test_leave_one_out_one_test_and_validation_per_user(spark, sf001):
    split = leave_one_out(core_positives(reviews_table(spark, sf001)))
    per_user = split.groupBy("user_id").agg(
        F.count_if(F.col("split") == "test").alias("t"), F.count_if(F.col("split") == "validation").alias("v")
    )
    assert per_user.where("t != 1 OR v != 1").count() == 0


def test_negatives_are_unseen(spark, sf001):
    core = core_positives(reviews_table(spark, sf001))
    out = S.sample_negatives(core, S.UniformItems(core), core, n_neg=4, seed=5)
    negs = out.where("label = 0")
    assert negs.join(core, ["user_id", "item_id"], "left_semi").count() == 0
    assert negs.count() <= 4 * core.count()


def test_weighted_negatives_are_unseen(spark, sf001):
    core = core_positives(reviews_table(spark, sf001))
    w = S.popularity_weights(core).select("item_id", "weight")
    out = S.sample_negatives(core, S.WeightedItems(w), core, n_neg=2, seed=5)
    assert out.where("label = 0").join(core, ["user_id", "item_id"], "left_semi").count() == 0


def test_dense_index_has_no_gaps(spark, sf001):
    idx = dense_index(reviews_table(spark, sf001), "user_id")
    n, lo, hi, d = idx.agg(F.count(F.lit(1)), F.min("idx"), F.max("idx"), F.count_distinct("idx")).first()
    assert (lo, hi, d) == (0, n - 1, n)
