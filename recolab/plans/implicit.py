"""Implicit-feedback jobs over a data folder: core, splits, popularity ranking and its evaluation.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.models.popularity import popularity_model as fit_popularity
from recolab.models.popularity import popularity_order
from recolab.operators import sampling
from recolab.operators.indexing import dense_index as _dense_index
from recolab.operators.interactions import confidence_weights as _confidence
from recolab.operators.interactions import core_positives, label_interactions as _label
from recolab.operators.metrics import loo_metrics_from_ranks, ranks_in_global_order
from recolab.operators.recommend import top_n_in_global_order
from recolab.operators.splits import leave_one_out as _loo
from recolab.plans.sqlparts import CORE, LOO_SPLIT, OWNERSHIP, POSITIVES, REVIEWS, posted_date_sql
from recolab.sources.tables import ownership_table, read_table, reviews_table

THRESHOLD_PAIRS = [(1, 1), (3, 5), (5, 10), (10, 20)]


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_positives(reviews_table(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    core = _core(spark, data_dir)
    return core, _loo(core)


# ---------------------------------------------------------------- k-core, labels, weights

def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive reviews surviving the 3/5 k-core (at most 10 rounds)."""
    return _core(spark, data_dir).select("user_id", "item_id", "posted")


K_CORE_SQL = CORE + "\nSELECT user_id, item_id, posted FROM core"


def label_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with ids, positives only, labelled 1.0, with the parsed posting date."""
    return _label(reviews_table(spark, data_dir)).select("user_id", "item_id", "posted_date", "label")


LABEL_INTERACTIONS_SQL = (
    "WITH " + REVIEWS + "\nSELECT user_id, item_id, " + posted_date_sql("posted")
    + " AS posted_date, 1.0 AS label FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND recommend"
)


def confidence_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled reviews with ids, weighted by 1 + 0.3·ln(1 + minutes/60) when positive."""
    labelled = _label(reviews_table(spark, data_dir), include_negative=True)
    out = _confidence(labelled, ownership_table(spark, data_dir), alpha=0.3)
    return out.select("user_id", "item_id", "label", "minutes", "confidence")


CONFIDENCE_WEIGHTS_SQL = (
    "WITH " + REVIEWS + ", " + OWNERSHIP + ",\n"
    "play AS (SELECT user_id, item_id, max(playtime_forever) AS m FROM ownership GROUP BY ALL),\n"
    "lab AS (SELECT r.user_id, r.item_id, CAST(r.recommend AS DOUBLE) AS label, CAST(coalesce(p.m, 0) AS BIGINT) AS minutes "
    "FROM reviews r LEFT JOIN play p ON r.user_id = p.user_id AND r.item_id = p.item_id "
    "WHERE r.user_id IS NOT NULL AND r.item_id IS NOT NULL)\n"
    "SELECT user_id, item_id, label, minutes, CASE WHEN label = 1.0 THEN 1 + 0.3 * ln(1 + minutes / 60.0) ELSE 1.0 END AS confidence FROM lab"
)


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, items and positives at each stage from raw reviews to the 3/5 core."""
    reviews = reviews_table(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    positives = reviews.where(F.col("recommend") == F.lit(True))
    core = _core(spark, data_dir)

    def summary(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("item_id").alias("items"),
            F.count_if(F.col("recommend") == F.lit(True)).alias("positive_rows"),
        )

    return summary(reviews, "reviews").unionByName(summary(positives, "positives")).unionByName(summary(core, "core"))


INTERACTION_SUMMARY_SQL = (
    CORE + ",\nrv AS (SELECT * FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL)\n"
    "SELECT 'reviews' AS stage, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, "
    "count(*) FILTER (WHERE recommend) AS positive_rows FROM rv\n"
    "UNION ALL SELECT 'positives', count(*), count(DISTINCT user_id), count(DISTINCT item_id), count(*) FROM positives\n"
    "UNION ALL SELECT 'core', count(*), count(DISTINCT user_id), count(DISTINCT item_id), count(*) FROM core"
)


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and items kept by one simultaneous pass of each (user_min, item_min) pair."""
    pos = _label(reviews_table(spark, data_dir)).select("user_id", "item_id")
    pairs = pos.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_w"))
    users = pairs.groupBy("user_id").agg(F.sum("_w").alias("_un"))
    items = pairs.groupBy("item_id").agg(F.sum("_w").alias("_in"))
    counted = pairs.join(users, "user_id").join(items, "item_id")
    grid = spark.createDataFrame(THRESHOLD_PAIRS, "user_min int, item_min int")
    pairs_arr = F.array(*[F.struct(F.lit(u).alias("user_min"), F.lit(i).alias("item_min")) for u, i in THRESHOLD_PAIRS])
    kept = (
        counted.select("*", F.explode(pairs_arr).alias("_g"))
        .select("*", "_g.*")
        .where((F.col("_un") >= F.col("user_min")) & (F.col("_in") >= F.col("item_min")))
    )
    agg = kept.groupBy("user_min", "item_min").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.sum("_w").cast("long").alias("rows"),
    )
    return grid.join(agg, ["user_min", "item_min"], "left").fillna(0, ["users", "items", "rows"]).select(
        "user_min", "item_min", "users", "items", "rows"
    )


THRESHOLD_IMPACT_SQL = (
    "WITH " + REVIEWS + ",\n"
    "pos AS (SELECT user_id, item_id FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND recommend),\n"
    "uc AS (SELECT user_id, count(*) AS n FROM pos GROUP BY user_id), ic AS (SELECT item_id, count(*) AS n FROM pos GROUP BY item_id),\n"
    "grid(user_min, item_min) AS (VALUES (1, 1), (3, 5), (5, 10), (10, 20))\n"
    "SELECT CAST(g.user_min AS INTEGER) AS user_min, CAST(g.item_min AS INTEGER) AS item_min, "
    "count(DISTINCT p.user_id) AS users, count(DISTINCT p.item_id) AS items, count(p.user_id) AS rows "
    "FROM grid g LEFT JOIN (pos p JOIN uc ON p.user_id = uc.user_id JOIN ic ON p.item_id = ic.item_id) "
    "ON uc.n >= g.user_min AND ic.n >= g.item_min GROUP BY g.user_min, g.item_min"
)


# ---------------------------------------------------------------- splits and indices

def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal leave-one-out of the 3/5 core: last positive 'test', the one before 'validation'."""
    _, split = _split(spark, data_dir)
    return split.select("user_id", "item_id", "posted_date", "split")


LEAVE_ONE_OUT_SQL = CORE + ",\n" + LOO_SPLIT + "\nSELECT user_id, item_id, posted_date, split FROM split"


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewed item ids -> 0..n-1 in text order."""
    return _dense_index(reviews_table(spark, data_dir), "item_id", "idx")


DENSE_INDEX_SQL = (
    "WITH " + REVIEWS + "\nSELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS BIGINT) AS idx "
    "FROM (SELECT DISTINCT item_id FROM reviews WHERE item_id IS NOT NULL)"
)


# ---------------------------------------------------------------- popularity ranker

def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core item's share of all core rows."""
    return fit_popularity(_core(spark, data_dir))


POPULARITY_MODEL_SQL = (
    CORE + "\nSELECT item_id, count(*) AS positives, count(*) / greatest((SELECT count(*) FROM core), 1) AS score "
    "FROM core GROUP BY item_id"
)


def popularity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight ∝ (positives + 1e-9)^0.75 per core item, with its CDF in item_id order."""
    return sampling.popularity_weights(_core(spark, data_dir), alpha=0.75)


POPULARITY_WEIGHTS_SQL = (
    CORE + ",\nc AS (SELECT item_id, count(*) AS positives, pow(count(*) + 1e-9, 0.75) AS raw FROM core GROUP BY item_id),\n"
    "w AS (SELECT item_id, positives, raw / sum(raw) OVER () AS weight FROM c)\n"
    "SELECT item_id, positives, weight, sum(weight) OVER (ORDER BY item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf FROM w"
)


def recommend_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unseen core items per core user by popularity, best first."""
    core = _core(spark, data_dir)
    order = popularity_order(fit_popularity(core))
    return top_n_in_global_order(core.select("user_id"), core.select("user_id", "item_id"), order, n=10)


RECOMMEND_IMPLICIT_SQL = (
    CORE + ",\npop AS (SELECT item_id, count(*) / (SELECT count(*) FROM core) AS score FROM core GROUP BY item_id),\n"
    "users AS (SELECT DISTINCT user_id FROM core),\n"
    "cand AS (SELECT u.user_id, p.item_id, p.score FROM users u, pop p "
    "WHERE NOT EXISTS (SELECT 1 FROM core c WHERE c.user_id = u.user_id AND c.item_id = p.item_id))\n"
    "SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ("
    "SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM cand) WHERE rank <= 10"
)


def _popularity_ranks(core: DataFrame, split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train")
    order = popularity_order(fit_popularity(train, items=core.select("item_id")))
    return ranks_in_global_order(split, order, history="train")


def loo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit, NDCG and precision at 10 of the popularity model under full-ranking leave-one-out."""
    core, split = _split(spark, data_dir)
    return loo_metrics_from_ranks(_popularity_ranks(core, split), ks=(10,))


def loo_metrics_multi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics at 5, 10 and 20 from one rank per user."""
    core, split = _split(spark, data_dir)
    return loo_metrics_from_ranks(_popularity_ranks(core, split), ks=(5, 10, 20))


def _loo_metrics_sql(ks: str) -> str:
    return (
        CORE + ",\n" + LOO_SPLIT + ",\n"
        "items AS (SELECT DISTINCT item_id FROM core),\n"
        "pop AS (SELECT i.item_id, count(s.item_id) AS c FROM items i LEFT JOIN (SELECT item_id FROM split WHERE split = 'train') s "
        "ON i.item_id = s.item_id GROUP BY i.item_id),\n"
        "tgt AS (SELECT user_id, item_id AS t FROM split WHERE split = 'test'),\n"
        "hist AS (SELECT DISTINCT user_id, item_id FROM split WHERE split = 'train'),\n"
        "ranks AS (SELECT tg.user_id, 1 + (SELECT count(*) FROM pop p WHERE (p.c > pt.c OR (p.c = pt.c AND p.item_id < tg.t)) "
        "AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = tg.user_id AND h.item_id = p.item_id)) AS r "
        "FROM tgt tg JOIN pop pt ON pt.item_id = tg.t),\n"
        f"ks(k) AS (VALUES {ks})\n"
        "SELECT CAST(k AS INTEGER) AS k, count(*) AS users, avg(CASE WHEN r <= k THEN 1.0 ELSE 0.0 END) AS hit, "
        "avg(CASE WHEN r <= k THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS ndcg, "
        "avg(CASE WHEN r <= k THEN 1.0 / k ELSE 0.0 END) AS precision FROM ranks, ks GROUP BY k"
    )


LOO_METRICS_SQL = _loo_metrics_sql("(10)")
LOO_METRICS_MULTI_K_SQL = _loo_metrics_sql("(5), (10), (20)")


# ---------------------------------------------------------------- samplers

def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core positives plus four uniform unobserved core items per positive (label 0)."""
    core = _core(spark, data_dir)
    items = sampling.UniformItems(core)
    return sampling.sample_negatives(core, items, core, n_neg=4, seed=42)


def sample_popular_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """As sample_negatives, drawing negatives ∝ popularity^0.75."""
    core = _core(spark, data_dir)
    weights = sampling.popularity_weights(core, alpha=0.75)
    items = sampling.WeightedItems(weights)
    return sampling.sample_negatives(core, items, core, n_neg=4, seed=42)


def bpr_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, positive, negative) per core positive, the negative a uniform unobserved core item."""
    core = _core(spark, data_dir)
    return sampling.bpr_triplets(core, sampling.UniformItems(core), core, seed=42)


def sampled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out item plus 99 seeded unseen core items per test user."""
    core, split = _split(spark, data_dir)
    return sampling.sampled_candidates(split, sampling.UniformItems(core), n_neg=99, seed=42)
