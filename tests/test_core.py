"""The interaction core, its draws and restarts."""

import os

from recolab.operators import sampling
from recolab.operators.interactions import core_positives
from recolab.plans.playtime import early_access_effect
from recolab.sources.tables import reviews_table
from recolab.streaming.jobs import drain, latest_snapshot, start_monthly_volume


def test_core_carries_no_review_text(spark, sf001):
    core = core_positives(reviews_table(spark, sf001))
    assert not {"review", "helpful", "funny"} & set(core.columns)
    assert core.select("row_id").distinct().count() == core.count()


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    reviews = reviews_table(spark, sf001)

    def draws(parts):
        core = core_positives(reviews.repartition(parts))
        items = sampling.UniformItems(core)
        uniform = sampling.sample_negatives(core, items, core, seed=3)
        popular = sampling.sample_negatives(core, sampling.WeightedItems(sampling.popularity_weights(core)), core, seed=3)
        triplets = sampling.bpr_triplets(core, items, core, seed=3)
        return [sorted(map(tuple, df.collect()), key=str) for df in (uniform, popular, triplets)]

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert draws(4) == draws(7)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_monthly_stream_restarts_after_a_cut_batch(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    rows = spark.createDataFrame([("2015-03-02",), ("2015-03-09",), ("2016-01-01",)], "date string")
    rows.write.parquet(source)
    os.makedirs(os.path.join(out, "batch=000000000-cut"))  # what a writer leaves that was stopped half-way
    drain(start_monthly_volume(spark, source, rows.schema, out, os.path.join(scratch_dir, "state")))
    assert sorted(r.reviews for r in latest_snapshot(spark, out).collect()) == [1, 2]


def test_early_access_reviews_are_compared_within_a_release_year(spark, scratch_dir):
    games = [("1", "2015-01-02"), ("1", "Mar 2014"), ("2", "Soon.."), (None, "2015-01-02")]
    reviews = [("1", True, 1.0, True), ("1", False, 4.0, True), ("1", True, None, False), ("1", None, 9.0, False), ("2", True, 2.0, True), ("3", False, 3.0, None)]
    spark.createDataFrame(games, "id string, release_date string").write.parquet(f"{scratch_dir}/games.parquet")
    spark.createDataFrame(reviews, "product_id string, recommended boolean, hours double, early_access boolean").write.parquet(f"{scratch_dir}/store_verdicts.parquet")
    found = {r.release_year: tuple(r)[1:] for r in early_access_effect(spark, scratch_dir).collect()}
    assert found == {2014: (2, 2, 0.5, 1.0, -0.5, 2.5, 9.0), None: (1, 0, 1.0, None, None, 2.0, None)}
