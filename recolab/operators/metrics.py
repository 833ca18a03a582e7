"""Error and ranking metrics.

Leave-one-out ranks are found by counting the candidates that beat the held-out
item, never by sorting a user's whole candidate list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def loo_metrics_from_ranks(ranks: DataFrame, ks: tuple[int, ...] = (10,)) -> DataFrame:
    """``(user_id, rank)`` -> per k: users, mean Hit@k, NDCG@k, Precision@k.

    hit = [rank ≤ k]; ndcg = hit / log2(rank + 1); precision = hit / k.
    """
    per_k = ranks.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    hit = (F.col("rank") <= F.col("k")).cast("double")
    return (
        per_k.groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg(hit).alias("hit"),
            F.avg(hit / F.log2(F.col("rank") + 1.0)).alias("ndcg"),
            F.avg(hit / F.col("k")).alias("precision"),
        )
        .select(F.col("k").cast("int"), "users", "hit", "ndcg", "precision")
    )


def ranks_in_global_order(split: DataFrame, order: DataFrame, history: str | tuple[str, ...] = "train") -> DataFrame:
    """Full-ranking LOO rank of each test item under a model that scores items alone.

    ``order`` holds ``item_id, grank`` over the candidate items (1 is best).
    Candidates are the items minus the user's ``history`` split rows, so
    rank = grank(target) − (distinct history items ranked above the target).
    """
    hist = (history,) if isinstance(history, str) else history
    targets = split.where(F.col("split") == "test").select("user_id", F.col("item_id").alias("_target"))
    targets = targets.join(order.select(F.col("item_id").alias("_target"), F.col("grank").alias("_tr")), "_target")
    seen = split.where(F.col("split").isin(*hist)).select("user_id", "item_id").distinct()
    seen = seen.join(order.select("item_id", "grank"), "item_id")
    above = (
        seen.join(targets.select("user_id", "_tr"), "user_id")
        .where(F.col("grank") < F.col("_tr"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_above"))
    )
    return targets.join(above, "user_id", "left").select(
        "user_id", (F.col("_tr") - F.coalesce(F.col("_above"), F.lit(0))).alias("rank")
    )


def rating_error(predictions: DataFrame, rating_col: str = "rating", pred_col: str = "prediction") -> DataFrame:
    """One row: n, RMSE and MAE."""
    e = F.col(pred_col) - F.col(rating_col)
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def _ranked_own_rows(predictions: DataFrame, k: int, tie_desc_text: bool = False, tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Each user's own rows ranked by prediction (the partial group limit keeps k per partition).

    Repeated (user, item) rows tie on prediction and id; ``tie_cols`` orders
    them deterministically.
    """
    tie = F.col("item_id").cast("string").desc() if tie_desc_text else F.col("item_id").asc()
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), tie, *[F.col(c).asc() for c in tie_cols])
    return predictions.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)


def precision_recall_at_k(predictions: DataFrame, k: int = 10, threshold: float = 4.0, tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Mean precision (hits / k) and recall (hits / relevant, 0 if none) over all users."""
    relevant = predictions.groupBy("user_id").agg(F.count_if(F.col("rating") >= threshold).alias("_rel"))
    hits = (
        _ranked_own_rows(predictions, k, tie_cols=tie_cols)
        .groupBy("user_id")
        .agg(F.count_if(F.col("rating") >= threshold).alias("_hits"))
    )
    per_user = relevant.join(hits, "user_id", "left").fillna(0, ["_hits"])
    recall = F.when(F.col("_rel") > 0, F.col("_hits") / F.col("_rel")).otherwise(F.lit(0.0))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("_hits") / F.lit(float(k))).alias("precision"),
        F.avg(recall).alias("recall"),
    ).select(F.lit(k).cast("int").alias("k"), "users", "precision", "recall")


def _ideal_dcg(n: F.Column, k: int) -> F.Column:
    """Σ_{i=1..min(n,k)} 1/log2(i+1), 0 when n = 0 (sequence(1, 0) is not empty, so guard it)."""
    top = F.least(n, F.lit(k))
    terms = F.transform(F.sequence(F.lit(1), F.greatest(top, F.lit(1))), lambda i: 1.0 / F.log2(i + 1.0))
    return F.when(top > 0, F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)).otherwise(F.lit(0.0))


def ndcg_at_k(predictions: DataFrame, k: int = 10, threshold: float = 4.0, tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Mean binary-gain NDCG@k of each user's own rows; users without relevant rows score 0."""
    relevant = predictions.groupBy("user_id").agg(F.count_if(F.col("rating") >= threshold).alias("_rel"))
    gain = (F.col("rating") >= threshold).cast("double") / F.log2(F.col("_pos") + 1.0)
    dcg = _ranked_own_rows(predictions, k, tie_cols=tie_cols).groupBy("user_id").agg(F.sum(gain).alias("_dcg"))
    per_user = relevant.join(dcg, "user_id", "left").fillna(0.0, ["_dcg"])
    ideal = _ideal_dcg(F.col("_rel"), k)
    ndcg = F.when(F.col("_rel") > 0, F.col("_dcg") / ideal).otherwise(F.lit(0.0))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg(ndcg).alias("ndcg")).select(
        F.lit(k).cast("int").alias("k"), "users", "ndcg"
    )


def coverage_at_k(predictions: DataFrame, catalogue: DataFrame, k: int = 10, tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Share of catalogue items found in any user's top k of their own rows.

    Ties are broken by the item id as text, descending.
    """
    recommended = _ranked_own_rows(predictions, k, tie_desc_text=True, tie_cols=tie_cols).select("item_id").distinct()
    cat = catalogue.select("item_id").distinct()
    found = recommended.join(cat, "item_id", "left_semi").count()
    n_rec = recommended.count()
    n_cat = cat.count()
    spark = predictions.sparkSession
    return spark.createDataFrame(
        [(k, n_rec, n_cat, (found / n_cat) if n_cat else None)],
        "k int, recommended long, catalogue long, coverage double",
    )


def t_two_sided_p(t: float | None, dof: int) -> float | None:
    """Two-sided Student t tail probability, via the regularised incomplete beta function."""
    if t is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2.0 * m - 1.0) * (a + 2.0 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2.0 * m) * (a + 2.0 * m + 1.0))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0) / a
