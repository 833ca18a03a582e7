"""Generalised matrix factorisation scored entirely in the JVM.

The GMF score is an elementwise product of the user and item embeddings, a
weighted sum and a sigmoid, so it needs no Python worker.  Rankers with dense
layers (MLP, NeuMF) are in :mod:`recolab.models.ncf`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gmf_logit_expr(u: F.Column, v: F.Column, w: list[float], b: float) -> F.Column:
    """Σ_d w[d]·u[d]·v[d] + b, with the weights inlined."""
    wl = F.array(*[F.lit(float(x)) for x in w])
    prod = F.zip_with(F.zip_with(u, v, lambda a, c: a * c), wl, lambda a, c: a * c)
    return F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x) + F.lit(float(b))


def sigmoid_expr(x: F.Column) -> F.Column:
    return 1.0 / (1.0 + F.exp(-x))


def score_gmf(pairs: DataFrame, users: DataFrame, items: DataFrame, w: list[float], b: float) -> DataFrame:
    """``pairs(user_idx, item_idx, …)`` + logit and score; ``users(user_idx, emb)``, ``items(item_idx, emb)``."""
    u = users.select("user_idx", F.col("emb").alias("_u"))
    v = items.select("item_idx", F.col("emb").alias("_v"))
    joined = pairs.join(u, "user_idx").join(v, "item_idx")
    logit = gmf_logit_expr(F.col("_u"), F.col("_v"), w, b)
    return joined.withColumn("logit", logit).withColumn("score", sigmoid_expr(F.col("logit"))).drop("_u", "_v")
