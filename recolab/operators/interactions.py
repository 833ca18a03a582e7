"""Interaction tables: labelling, k-core filtering and playtime confidence weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recolab.functions.text import posted_date
from recolab.session import freeze


def label_interactions(reviews: DataFrame, include_negative: bool = False) -> DataFrame:
    """Reviews usable as interactions: non-null user and item, labelled from ``recommend``.

    Positives only by default (label 1.0).  With ``include_negative`` every row
    stays, labelled 1.0 / 0.0, or null when ``recommend`` is null; such a row
    still counts towards the k-core and as seen, but is neither a positive nor
    a real negative.
    """
    kept = reviews.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    if not include_negative:
        kept = kept.where(F.col("recommend") == F.lit(True))
    return kept.withColumn("posted_date", posted_date("posted")).withColumn(
        "label", F.col("recommend").cast("double")
    )


def k_core(
    interactions: DataFrame,
    min_user: int = 3,
    min_item: int = 5,
    max_rounds: int = 10,
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """Rows of ``interactions`` that survive the iterative k-core.

    A round drops every row of users with fewer than ``min_user`` rows, then,
    counting on what is left, every row of items with fewer than ``min_item``
    rows.  Rows, not distinct partners, are counted (repeats count).  The loop
    stops after a round that drops nothing, or after ``max_rounds`` rounds.

    The rounds run on the pair table (user, item, multiplicity), which is at
    most as large as the input; each round is checkpointed so the plan does not
    grow, and only one scalar per round reaches the driver.  The surviving
    pairs are finally semi-joined back to the rows.
    """
    pairs = interactions.groupBy(user_col, item_col).agg(F.count(F.lit(1)).alias("_w"))
    pairs = freeze(pairs)
    total = pairs.agg(F.sum("_w")).first()[0] or 0
    for _ in range(max_rounds):
        users = pairs.groupBy(user_col).agg(F.sum("_w").alias("_n")).where(F.col("_n") >= min_user)
        step = pairs.join(users.select(user_col), user_col, "left_semi")
        items = step.groupBy(item_col).agg(F.sum("_w").alias("_n")).where(F.col("_n") >= min_item)
        step = freeze(step.join(items.select(item_col), item_col, "left_semi"))
        kept = step.agg(F.sum("_w")).first()[0] or 0
        pairs = step
        if kept == total:
            break
        total = kept
    return interactions.join(pairs.select(user_col, item_col), [user_col, item_col], "left_semi")


def core_interactions(reviews: DataFrame, include_negative: bool = False, min_user: int = 3, min_item: int = 5, max_rounds: int = 10) -> DataFrame:
    """Labelled reviews with ids, reduced by the k-core, with a parsed ``posted_date``; positives only by default.

    Only ids, verdict and date are carried, not the review texts.  ``row_id`` is the
    pair with a number within its repeats, so it does not depend on partitioning.
    The result is checkpointed, so the several jobs built on it (splits, counts,
    samplers) see the same rows.
    """
    slim = reviews.select("user_id", "item_id", "recommend", "posted")
    core = k_core(label_interactions(slim, include_negative), min_user, min_item, max_rounds)
    repeats = Window.partitionBy("user_id", "item_id").orderBy("posted_date", "posted", "label")
    numbered = core.withColumn("_copy", F.row_number().over(repeats))
    return freeze(numbered.withColumn("row_id", F.struct("user_id", "item_id", "_copy")).drop("_copy"))


def core_positives(reviews: DataFrame, min_user: int = 3, min_item: int = 5, max_rounds: int = 10) -> DataFrame:
    """:func:`core_interactions` of the positive reviews."""
    return core_interactions(reviews, False, min_user, min_item, max_rounds)


def max_playtime(ownership: DataFrame) -> DataFrame:
    """Largest ``playtime_forever`` per (user, item): one row per pair, so joins never multiply rows."""
    return ownership.groupBy("user_id", "item_id").agg(F.max("playtime_forever").alias("minutes"))


def confidence_weights(labelled: DataFrame, ownership: DataFrame | None, alpha: float = 0.3) -> DataFrame:
    """Weight each interaction by play time: positives get ``1 + alpha·ln(1 + minutes/60)``.

    ``minutes`` is the largest playtime of the pair, 0 when not owned or null;
    other labels get 1.0.  Without an ownership table every weight is 1.0.
    Each input row gives exactly one output row (the playtime side is reduced
    to one row per pair before the join).
    """
    if ownership is None:
        return labelled.withColumn("minutes", F.lit(0).cast("long")).withColumn("confidence", F.lit(1.0))
    joined = labelled.join(max_playtime(ownership), ["user_id", "item_id"], "left")
    minutes = F.coalesce(F.col("minutes"), F.lit(0)).cast("long")
    conf = F.when(F.col("label") == 1.0, 1.0 + alpha * F.log1p(minutes / 60.0)).otherwise(F.lit(1.0))
    return joined.withColumn("minutes", minutes).withColumn("confidence", conf.cast("double"))
