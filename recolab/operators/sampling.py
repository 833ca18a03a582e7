"""Negative sampling: seeded draws of unobserved items, uniform or popularity-weighted.

A draw is a hash of (seed, request key, slot, attempt), so it does not depend
on partitioning.  Draws that hit an observed item are retried with the next
attempt number, up to a bound; a slot whose attempts all fail stays empty.
Retries run only for the unfilled slots, in a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolab.functions.hashing import seeded_hash, seeded_uniform
from recolab.operators.indexing import global_position, global_running_sum

# Items tables up to this many rows are broadcast to the draws; larger ones are shuffled.
BROADCAST_ITEM_ROWS = 2_000_000
# Buckets of the [0, 1) interval used to look a weighted draw up in the CDF.
CDF_BUCKETS = 4096


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ITEM_ROWS else df


class UniformItems:
    """Uniform draws over a table of candidate item ids."""

    def __init__(self, items: DataFrame):
        distinct = items.select("item_id").distinct()
        self.table = global_position(distinct, [F.col("item_id").asc()], "_idx")
        self.size = self.table.count()

    def pick(self, draws: DataFrame, seed: int, key_cols: list[str]) -> DataFrame:
        if self.size == 0:
            return draws.withColumn("item_id", F.lit(None).cast("string")).where(F.lit(False))
        idx = F.pmod(seeded_hash(seed, *key_cols), F.lit(self.size))
        return draws.withColumn("_idx", idx).join(_maybe_broadcast(self.table, self.size), "_idx").drop("_idx")

    def first_unseen(self, requests: DataFrame, key_cols: list[str], observed: DataFrame, seed: int, max_attempts: int, first_pass: int) -> DataFrame:
        """The request rows with the first drawn item that the user has not observed.

        A user's observed items travel to the requests as one list, so attempts never become rows.
        """
        table = _maybe_broadcast(self.table, self.size)
        seen = observed.join(table, "item_id").groupBy("user_id").agg(F.collect_set("_idx").alias("_seen"))
        asked = requests.dropna(subset=key_cols).join(seen.hint("shuffle_hash"), "user_id", "left")

        def first(lo: int, hi: int) -> Column:
            drawn = F.transform(F.sequence(F.lit(lo), F.lit(hi - 1)), lambda a: F.pmod(seeded_hash(seed, *key_cols, a), F.lit(self.size)))
            return F.get(F.filter(drawn, lambda i: F.col("_seen").isNull() | ~F.array_contains("_seen", i)), F.lit(0))

        # Later attempts are drawn only for slots that the first ones leave empty.
        passes = [first(lo, hi) for lo, hi in ((0, min(first_pass, max_attempts)), (first_pass, max_attempts)) if lo < hi]
        drawn = asked.withColumn("_idx", F.coalesce(*passes)).select(*requests.columns, "_idx")
        return drawn.join(table, "_idx").drop("_idx")


class WeightedItems:
    """Draws with probability ∝ weight, by inverse CDF.

    ``weights`` holds ``item_id, weight`` (weights need not be normalised).
    Each item covers [cdf_lo, cdf_hi); a draw u finds its item by an
    equi-join on the bucket of u plus a range check, so no draw scans the
    whole table.
    """

    def __init__(self, weights: DataFrame):
        total = weights.agg(F.sum("weight")).first()[0] or 0.0
        norm = weights.select("item_id", (F.col("weight") / F.lit(total if total > 0 else 1.0)).alias("_w"))
        cdf = global_running_sum(norm, [F.col("item_id").asc()], "_w", "_hi")
        cdf = cdf.withColumn("_lo", F.col("_hi") - F.col("_w"))
        lo_b = F.floor(F.col("_lo") * CDF_BUCKETS).cast("long")
        hi_b = F.least(F.floor(F.col("_hi") * CDF_BUCKETS).cast("long"), F.lit(CDF_BUCKETS - 1))
        self.table = cdf.where(F.col("_w") > 0).withColumn("_b", F.explode(F.sequence(lo_b, F.greatest(lo_b, hi_b))))
        self.size = self.table.count()
        self.last = cdf.where(F.col("_w") > 0).agg(F.max("item_id")).first()[0]

    def pick(self, draws: DataFrame, seed: int, key_cols: list[str]) -> DataFrame:
        if self.size == 0:
            return draws.withColumn("item_id", F.lit(None).cast("string")).where(F.lit(False))
        u = seeded_uniform(seed, *key_cols)
        with_u = draws.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * CDF_BUCKETS).cast("long"))
        hit = (F.col("_u") >= F.col("_lo")) & ((F.col("_u") < F.col("_hi")) | (F.col("item_id") == F.lit(self.last)))
        table = _maybe_broadcast(self.table.select("_b", "item_id", "_lo", "_hi"), self.size)
        return with_u.join(table, "_b").where(hit).drop("_u", "_b", "_lo", "_hi")


def draw_unobserved(
    requests: DataFrame,
    key_cols: list[str],
    items: UniformItems | WeightedItems,
    observed: DataFrame,
    seed: int,
    max_attempts: int = 50,
    first_pass: int = 3,
) -> DataFrame:
    """One item per request row, never one of the request user's ``observed`` items.

    ``requests`` must have ``user_id`` and unique ``key_cols``; ``observed``
    holds ``(user_id, item_id)`` pairs.  Returns the request rows that were
    filled, with ``item_id``.
    """
    if isinstance(items, UniformItems) and items.size:
        return items.first_unseen(requests, key_cols, observed, seed, max_attempts, first_pass)
    obs = observed.select("user_id", "item_id").distinct()

    def attempt(reqs: DataFrame, lo: int, hi: int) -> DataFrame:
        tries = reqs.withColumn("_attempt", F.explode(F.sequence(F.lit(lo), F.lit(hi - 1))))
        picked = items.pick(tries, seed, key_cols + ["_attempt"])
        fresh = picked.join(obs, ["user_id", "item_id"], "left_anti")
        best = fresh.groupBy(*key_cols).agg(F.min_by("item_id", "_attempt").alias("item_id"))
        return reqs.join(best, key_cols)

    first = min(first_pass, max_attempts)
    filled = attempt(requests, 0, first)
    if max_attempts <= first:
        return filled
    pending = requests.join(filled.select(*key_cols), key_cols, "left_anti")
    return filled.unionByName(attempt(pending, first, max_attempts))


def sample_negatives(
    positives: DataFrame,
    items: UniformItems | WeightedItems,
    observed: DataFrame,
    n_neg: int = 4,
    seed: int = 42,
    max_attempts: int = 50,
) -> DataFrame:
    """Positives (label 1, confidence 1) plus up to ``n_neg`` drawn negatives each (label 0, confidence 1).

    ``positives`` needs ``row_id``; negatives are drawn with replacement.
    """
    pos = positives.select("row_id", "user_id", "item_id")
    if n_neg <= 0:
        slots = pos.limit(0).withColumn("_slot", F.lit(0))
    else:
        # Dealt by user before rows multiply, as the draws need them.
        slots = pos.drop("item_id").repartition("user_id").withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(n_neg - 1))))
    negs = draw_unobserved(slots, ["row_id", "_slot"], items, observed, seed, max_attempts)
    out_pos = pos.select("user_id", "item_id", F.lit(1.0).alias("label"), F.lit(1.0).alias("confidence"))
    out_neg = negs.select("user_id", "item_id", F.lit(0.0).alias("label"), F.lit(1.0).alias("confidence"))
    return out_pos.unionByName(out_neg)


def bpr_triplets(positives: DataFrame, items: UniformItems | WeightedItems, observed: DataFrame, seed: int = 42, max_attempts: int = 50) -> DataFrame:
    """(user_id, pos_item, neg_item) per positive; neg_item null after ``max_attempts`` failed draws."""
    req = positives.select("row_id", "user_id", F.col("item_id").alias("pos_item"))
    drawn = draw_unobserved(req.drop("pos_item"), ["row_id"], items, observed, seed, max_attempts)
    return req.join(drawn.select("row_id", F.col("item_id").alias("neg_item")), "row_id", "left").select(
        "user_id", "pos_item", "neg_item"
    )


def sampled_candidates(split: DataFrame, items: UniformItems | WeightedItems, n_neg: int = 99, seed: int = 42, max_attempts: int = 50) -> DataFrame:
    """Per test user: the held-out item (is_target) plus up to ``n_neg`` unseen draws with replacement.

    Draws exclude the user's train and validation items and the test item.
    """
    targets = split.where(F.col("split") == "test").select("user_id", "item_id")
    observed = split.select("user_id", "item_id")
    slots = targets.select("user_id").repartition("user_id").withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(max(n_neg, 1) - 1))))
    if n_neg <= 0:
        slots = slots.where(F.lit(False))
    drawn = draw_unobserved(slots, ["user_id", "_slot"], items, observed, seed, max_attempts)
    return targets.select("user_id", "item_id", F.lit(True).alias("is_target")).unionByName(
        drawn.select("user_id", "item_id", F.lit(False).alias("is_target"))
    )


def popularity_weights(core: DataFrame, alpha: float = 0.75) -> DataFrame:
    """``item_id, positives, weight, cdf``: weight ∝ (positives + 1e-9)^alpha; cdf in item_id text order."""
    counts = core.groupBy("item_id").agg(F.count(F.lit(1)).alias("positives"))
    raw = counts.withColumn("_raw", F.pow(F.col("positives") + F.lit(1e-9), F.lit(alpha)))
    total = raw.agg(F.sum("_raw")).first()[0] or 1.0
    weighted = raw.withColumn("weight", F.col("_raw") / F.lit(total)).drop("_raw")
    return global_running_sum(weighted, [F.col("item_id").asc()], "weight", "cdf").select(
        "item_id", "positives", "weight", "cdf"
    )
