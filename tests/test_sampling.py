"""Draws of unobserved items on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from recolab.operators.sampling import UniformItems, sampled_candidates
from recolab.session import freeze


def test_draws_of_a_user_stay_in_one_task(spark):
    rows = [(f"u{u}", f"g{(u + k) % 9}", part) for u in range(12) for k, part in enumerate(["train", "train", "validation", "test"])]
    split = freeze(spark.createDataFrame(rows, "user_id string, item_id string, split string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        drawn = sampled_candidates(split, UniformItems(split), n_neg=20).where("NOT is_target").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(drawn) == 12 * 20
    assert not {(r.user_id, r.item_id) for r in drawn} & {(u, i) for u, i, _ in rows}
    assert len({(r.user_id, r.task) for r in drawn}) == 12
