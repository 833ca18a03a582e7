"""Train / validation / test splits: temporal leave-one-out, per-user stratified, k-fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recolab.functions.hashing import seeded_hash
from recolab.operators.indexing import global_position

# A hash splits into this many ordered buckets (top 8 bits of a 63-bit hash).
_BUCKET_BITS = 8


def flag_lowest(df: DataFrame, group_cols: list[str], key: Column, k: Column, out_col: str) -> DataFrame:
    """Flag the ``k`` rows with the smallest ``key`` inside each group.

    ``key`` is a non-negative 63-bit hash and ``k`` a per-row column constant
    within a group.  A large group is not sorted in one task: rows are counted
    per (group, hash bucket), whole buckets are decided from the running
    counts, and only the single boundary bucket of a group is ranked row by row.
    """
    b = F.shiftright(key, 63 - _BUCKET_BITS)
    tagged = df.withColumn("_key", key).withColumn("_bucket", b).withColumn("_k", k)
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"), F.first("_k").alias("_k"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_incl", F.sum("_cnt").over(w)).select(
        *group_cols, "_bucket", (F.col("_incl") - F.col("_cnt")).alias("_before"), "_incl", "_k"
    )
    state = (
        F.when(F.col("_incl") <= F.col("_k"), F.lit("all"))
        .when(F.col("_before") >= F.col("_k"), F.lit("none"))
        .otherwise(F.lit("edge"))
    )
    states = counts.select(*group_cols, "_bucket", state.alias("_state"), (F.col("_k") - F.col("_before")).alias("_need"))
    joined = tagged.drop("_k").join(states, group_cols + ["_bucket"])
    sure = joined.where(F.col("_state") != "edge").withColumn(out_col, F.col("_state") == "all")
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy("_key"))
    edge = joined.where(F.col("_state") == "edge").withColumn(out_col, rank <= F.col("_need"))
    return sure.unionByName(edge).drop("_key", "_bucket", "_state", "_need")


def leave_one_out(core: DataFrame, date_col: str = "posted_date", label_col: str | None = "label") -> DataFrame:
    """Temporal leave-one-out per user: last row 'test', second last 'validation', rest 'train'.

    Rows are ordered by date (nulls first), ties by item_id ascending; only
    positives (label 1) are placed, negatives and null labels stay in 'train'.
    Users with fewer than 3 positives are dropped.  ``core`` needs a unique
    ``row_id``.  The top two rows per user come from a row-number filter that
    Spark evaluates as a partial group limit before the shuffle, so a user with
    a huge history sends only two rows per partition.
    """
    is_pos = F.lit(True) if label_col is None else (F.col(label_col) == 1.0)
    positives = core.where(is_pos)
    order = Window.partitionBy("user_id").orderBy(
        F.col(date_col).desc_nulls_last(), F.col("item_id").desc(), F.col("row_id").desc()
    )
    top2 = positives.select("row_id", F.row_number().over(order).alias("_pos")).where(F.col("_pos") <= 2)
    eligible = positives.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 3)
    split = F.when(F.col("_pos") == 1, "test").when(F.col("_pos") == 2, "validation").otherwise("train")
    return (
        core.join(eligible.select("user_id"), "user_id", "left_semi")
        .join(top2, "row_id", "left")
        .withColumn("split", split)
        .drop("_pos")
    )


def stratified_split(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Per user, exactly ``bround(n·test_fraction)`` seeded random rows go to 'test' (halves to even)."""
    keys = key_cols or ["user_id", "item_id", "rated_at", "rating"]
    sizes = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    with_k = ratings.join(sizes, "user_id").withColumn("_k", F.bround(F.col("_n") * test_fraction, 0).cast("long"))
    flagged = flag_lowest(with_k, ["user_id"], seeded_hash(seed, *keys), F.col("_k"), "_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test", "_n", "_k")


def kfold_split(ratings: DataFrame, k: int = 5, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Assign every row one of ``k`` folds of near-equal size by a seeded global shuffle.

    Rows are put in a hash order (ties broken by the row's own values), given a
    global position without a single-partition window, and dealt round-robin.
    """
    keys = key_cols or ["user_id", "item_id", "rated_at", "rating"]
    h = seeded_hash(seed, *keys)
    ordered = ratings.withColumn("_h", h)
    positioned = global_position(ordered, [F.col("_h").asc()] + [F.col(c).asc() for c in keys], "_pos")
    return positioned.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")
