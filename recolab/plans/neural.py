"""Implicit-feedback training jobs: the indexed interaction table, content tokens, neural rankers and their evaluation.

Each public function takes ``(spark, data_dir)``.  The interaction table and
its dictionaries come from the 3/5 core of positive reviews; neural rankers
train epoch by epoch as Spark jobs (see :mod:`recolab.models.ncf`) and are
evaluated with full-catalogue and sampled leave-one-out ranks.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions.tokens import merged_tokens
from recolab.models import ncf
from recolab.models.mf import fit_biased_mf
from recolab.models.popularity import popularity_model
from recolab.operators import sampling
from recolab.operators.blocked import blocked_top_n
from recolab.operators.indexing import dense_index, global_position
from recolab.operators.interactions import confidence_weights, core_positives
from recolab.operators.metrics import loo_metrics_from_ranks
from recolab.operators.splits import leave_one_out
from recolab.plans.sqlparts import CORE, OWNERSHIP
from recolab.session import freeze, fresh_dir
from recolab.sources.tables import ownership_table, read_table, reviews_table

PLAYTIME_ALPHA = 0.3
KS = (5, 10, 20)


# ---------------------------------------------------------------- interaction table and content

def indexed_interactions(reviews: DataFrame, ownership: DataFrame, alpha: float = PLAYTIME_ALPHA) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Core positives with dense user and item indices and playtime confidence, and the two dictionaries."""
    core = core_positives(reviews)
    users = dense_index(core, "user_id", "user_idx")
    items = dense_index(core, "item_id", "item_idx")
    weighted = confidence_weights(core, ownership, alpha=alpha)
    table = weighted.join(users, "user_id").join(items, "item_id")
    return table, users, items


def catalogue_vocabulary(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, token)`` pairs of every catalogue row, and the sorted vocabulary ``(token, token_idx)``.

    Tokens: genres, tags and specs merged, HTML-unescaped, trimmed, empties
    dropped.  The vocabulary covers every catalogue row, in code-point order.
    """
    pairs = games.select(F.col("id").cast("string").alias("id"), F.explode(merged_tokens("genres", "tags", "specs")).alias("token")).distinct()
    pairs = freeze(pairs)
    vocab = global_position(pairs.select("token").distinct(), [F.col("token").asc()], "token_idx").select(
        "token", F.col("token_idx").cast("int")
    )
    return pairs, freeze(vocab)


def item_tokens(items: DataFrame, pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(item_idx, item_id, token_idx)``: sorted distinct token indices of each indexed item; empty if uncatalogued.

    A repeated catalogue id contributes the union of its rows' tokens.
    """
    per_id = pairs.join(vocab, "token").groupBy(F.col("id").alias("item_id")).agg(F.sort_array(F.collect_set("token_idx")).alias("_t"))
    return items.join(per_id, "item_id", "left").select(
        "item_idx", "item_id", F.coalesce("_t", F.array().cast("array<int>")).alias("token_idx")
    )


def build_interaction_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole training-table job: positive reviews, 3/5 core, dense indices, playtime confidence.

    Writes the interactions, the user and item dictionaries, the token
    vocabulary and the content tokens of every indexed item under ``out_dir``.
    """
    out = out_dir or fresh_dir(spark, "interaction_table")
    table, users, items = indexed_interactions(reviews_table(spark, data_dir), ownership_table(spark, data_dir))
    table.select("user_id", "item_id", "user_idx", "item_idx", "posted_date", "label", "confidence").write.mode(
        "errorifexists"
    ).parquet(f"{out}/interactions")
    users.write.mode("errorifexists").parquet(f"{out}/user_index")
    items.write.mode("errorifexists").parquet(f"{out}/item_index")
    pairs, vocab = catalogue_vocabulary(read_table(spark, data_dir, "games"))
    vocab.write.mode("errorifexists").parquet(f"{out}/vocabulary")
    item_tokens(items, pairs, vocab).write.mode("errorifexists").parquet(f"{out}/item_tokens")
    return spark.read.parquet(f"{out}/interactions")


BUILD_INTERACTION_TABLE_SQL = (
    CORE + ",\n" + OWNERSHIP + ",\n"
    "play AS (SELECT user_id, item_id, max(playtime_forever) AS m FROM ownership GROUP BY ALL),\n"
    "ui AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_idx FROM (SELECT DISTINCT user_id FROM core)),\n"
    "ii AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS BIGINT) AS item_idx FROM (SELECT DISTINCT item_id FROM core))\n"
    "SELECT c.user_id, c.item_id, ui.user_idx, ii.item_idx, c.posted_date, 1.0 AS label, "
    f"1 + {PLAYTIME_ALPHA} * ln(1 + coalesce(p.m, 0) / 60.0) AS confidence "
    "FROM core c JOIN ui ON c.user_id = ui.user_id JOIN ii ON c.item_id = ii.item_id "
    "LEFT JOIN play p ON c.user_id = p.user_id AND c.item_id = p.item_id"
)


def content_multi_hot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multi-hot content tokens of every reviewed game over the sorted vocabulary of the whole catalogue."""
    out = out_dir or fresh_dir(spark, "content_multi_hot")
    pairs, vocab = catalogue_vocabulary(read_table(spark, data_dir, "games"))
    vocab.write.mode("errorifexists").parquet(f"{out}/vocabulary")
    items = dense_index(reviews_table(spark, data_dir), "item_id", "item_idx")
    return item_tokens(items, pairs, vocab)


def _unescaped_token_sql(expr: str) -> str:
    s = expr
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")):
        s = f"replace({s}, '{entity}', '{char}')"
    return f"regexp_replace({s}, '^\\s+|\\s+$', '', 'g')"


CONTENT_MULTI_HOT_SQL = (
    "WITH reviews AS (SELECT r.item_id AS item_id FROM (SELECT UNNEST(reviews) AS r FROM user_reviews)),\n"
    "items AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS BIGINT) AS item_idx "
    "FROM (SELECT DISTINCT item_id FROM reviews WHERE item_id IS NOT NULL)),\n"
    "raw AS (SELECT CAST(id AS VARCHAR) AS id, UNNEST(list_concat(coalesce(genres, []), coalesce(tags, []), coalesce(specs, []))) AS t FROM games),\n"
    f"tok AS (SELECT DISTINCT id, {_unescaped_token_sql('t')} AS token FROM raw WHERE t IS NOT NULL),\n"
    "vocab AS (SELECT token, CAST(row_number() OVER (ORDER BY token COLLATE \"binary\") - 1 AS INTEGER) AS token_idx "
    "FROM (SELECT DISTINCT token FROM tok WHERE token <> '')),\n"
    "per_id AS (SELECT id, list_sort(list(DISTINCT v.token_idx)) AS ts FROM tok JOIN vocab v ON tok.token = v.token GROUP BY id)\n"
    "SELECT i.item_idx, i.item_id, coalesce(p.ts, CAST([] AS INTEGER[])) AS token_idx FROM items i LEFT JOIN per_id p ON i.item_id = p.id"
)


# ---------------------------------------------------------------- prepared data shared by the rankers

@dataclass
class Prepared:
    """The indexed core, its leave-one-out split, dictionaries and content tokens."""

    split: DataFrame  # user_id, item_id, user_idx, item_idx, posted_date, label, confidence, row_id, split
    users: DataFrame  # user_id, user_idx
    items: DataFrame  # item_id, item_idx
    content: DataFrame  # item_idx, item_id, token_idx
    n_tokens: int
    uniform: sampling.UniformItems  # every core item, for the draws of all epochs

    def part(self, name: str) -> DataFrame:
        return self.split.where(F.col("split") == name)


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    table, users, items = indexed_interactions(reviews_table(spark, data_dir), ownership_table(spark, data_dir))
    users, items = freeze(users), freeze(items)
    split = freeze(leave_one_out(table))
    pairs, vocab = catalogue_vocabulary(read_table(spark, data_dir, "games"))
    content = freeze(item_tokens(items, pairs, vocab))
    return Prepared(split, users, items, content, vocab.count(), sampling.UniformItems(items))


def epoch_rows(prep: Prepared, epoch: int, n_neg: int = 4, popular: bool = False, alpha: float = 0.75) -> DataFrame:
    """Training rows of one epoch: train positives with their confidence plus ``n_neg`` negatives each (seed = epoch)."""
    train = prep.part("train")
    if popular:
        items = sampling.WeightedItems(sampling.popularity_weights(train, alpha).select("item_id", "weight"))
    else:
        items = prep.uniform
    drawn = sampling.sample_negatives(train, items, train, n_neg=n_neg, seed=epoch)
    negs = drawn.where(F.col("label") == 0.0).join(prep.users, "user_id").join(prep.items, "item_id")
    pos = train.select("user_idx", "item_idx", "label", "confidence")
    return pos.unionByName(negs.select("user_idx", "item_idx", "label", "confidence"))


def epoch_triplets(prep: Prepared, epoch: int) -> DataFrame:
    """``(user_idx, pos_idx, neg_idx)`` per train positive, one unobserved item each (seed = epoch)."""
    train = prep.part("train")
    trip = sampling.bpr_triplets(train, prep.uniform, train, seed=epoch)
    inames = prep.items.select(F.col("item_id").alias("_i"), "item_idx")
    return (
        trip.join(prep.users, "user_id")
        .join(inames.withColumnRenamed("_i", "pos_item").withColumnRenamed("item_idx", "pos_idx"), "pos_item")
        .join(inames.withColumnRenamed("_i", "neg_item").withColumnRenamed("item_idx", "neg_idx"), "neg_item", "left")
        .select("user_idx", "pos_idx", "neg_idx")
    )


def _targets(prep: Prepared, which: str) -> DataFrame:
    return prep.part(which).select("user_idx", F.col("item_idx").alias("target_idx"))


def full_metrics(model: ncf.NeuralModel, prep: Prepared, which: str = "test", history: tuple[str, ...] = ("train",), ks=KS) -> DataFrame:
    """Full-ranking leave-one-out metrics of ``model`` on the ``which`` rows; ``history`` rows are not candidates."""
    seen = prep.split.where(F.col("split").isin(*history)).select("user_idx", "item_idx")
    ranks = ncf.full_ranks(model, _targets(prep, which), seen, prep.items.select("item_idx"), up_to=max(ks))
    return loo_metrics_from_ranks(ranks, ks)


def sampled_ranks(scored: DataFrame) -> DataFrame:
    """Rank of each user's target among its sampled candidates: 1 + draws scoring above, or equal with a smaller id."""
    tgt = scored.where("is_target").select("user_id", F.col("item_id").alias("_t"), F.col("s").alias("_ts"))
    draws = scored.where(~F.col("is_target")).join(tgt, "user_id")
    beats = (F.col("s") > F.col("_ts")) | ((F.col("s") == F.col("_ts")) & (F.col("item_id") < F.col("_t")))
    above = draws.groupBy("user_id").agg(F.count_if(beats).alias("_a"))
    return tgt.join(above, "user_id", "left").select("user_id", (1 + F.coalesce("_a", F.lit(0))).alias("rank"))


def sampled_candidates_of(prep: Prepared, n_neg: int = 99, seed: int = 42) -> DataFrame:
    return freeze(sampling.sampled_candidates(prep.split, prep.uniform, n_neg=n_neg, seed=seed))


def sampled_metrics(model: ncf.NeuralModel, prep: Prepared, candidates: DataFrame, ks=KS) -> DataFrame:
    pairs = candidates.join(prep.users, "user_id").join(prep.items, "item_id")
    scored = ncf.score_pairs(model, pairs).withColumnRenamed("logit", "s")
    return loo_metrics_from_ranks(sampled_ranks(scored), ks)


def popularity_scores(prep: Prepared) -> DataFrame:
    return popularity_model(prep.part("train"), items=prep.items.select("item_id"))


def sampled_loo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity under sampled leave-one-out: each test game against 99 seeded unseen core games, k 5, 10, 20."""
    core = core_positives(reviews_table(spark, data_dir))
    split = freeze(leave_one_out(core))
    candidates = sampling.sampled_candidates(split, sampling.UniformItems(core), n_neg=99, seed=42)
    pop = popularity_model(split.where(F.col("split") == "train"), items=core.select("item_id"))
    scored = candidates.join(pop.select("item_id", F.col("positives").alias("s")), "item_id")
    return loo_metrics_from_ranks(sampled_ranks(scored), KS)


# ---------------------------------------------------------------- training

@dataclass
class TrainSettings:
    kind: str = "neumf"
    gmf_dim: int = 32
    mlp_dim: int = 64
    hidden: tuple[int, ...] = (128, 64, 32)
    use_content: bool = False
    loss: str = "bce"
    n_neg: int = 4
    n_epochs: int = 20
    patience: int = 4
    lr: float = 1e-3
    weight_decay: float = 1e-4
    dropout: float = 0.0
    batch_size: int = 512
    use_confidence: bool = False
    popular_negatives: bool = False
    seed: int = 42
    k: int = 10
    rows_per_block: int = 200_000


class EpochRows:
    """The sampled rows of each epoch, drawn once for all rankers that ask for them, also from several threads."""

    def __init__(self):
        self._rows: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, Lock] = {}

    def get(self, key: tuple, draw: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._rows:
                self._rows[key] = freeze(draw())
            return self._rows[key]


def side_by_side(jobs: list[Callable[[], object]], parallelism: int = 4) -> list:
    """The results of ``jobs``, in their order, ``parallelism`` running at a time; one ranker alone keeps few cores busy."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda job: job(), jobs))


def new_model(prep: Prepared, s: TrainSettings) -> ncf.NeuralModel:
    shape = ncf.NetShape(s.kind, s.gmf_dim, s.mlp_dim, tuple(s.hidden), prep.n_tokens if s.use_content else 0)
    return ncf.init_model(prep.users, prep.items, shape, seed=s.seed, content=prep.content)


def train_ranker(
    prep: Prepared, s: TrainSettings, epoch_data: EpochRows | None = None, make_rows: Callable[[int], DataFrame] | None = None
) -> tuple[ncf.NeuralModel, list[tuple]]:
    """Early-stopped training: per epoch resample (seed = epoch), train, validate NDCG@k on the validation rows.

    The rate halves at the third epoch in a row without improvement (floor 1e-5); training
    stops after ``patience`` such epochs; the strictly best epoch's model is
    returned with the history ``(epoch, lr, loss, val_hit, val_ndcg, best)``.
    ``epoch_data`` keeps the sampled rows per epoch across calls; ``make_rows`` gives an
    epoch's rows in place of the usual draws.
    """
    epoch_data = epoch_data or EpochRows()

    def draw(epoch: int) -> DataFrame:
        if make_rows is not None:
            return make_rows(epoch)
        return epoch_triplets(prep, epoch) if s.loss == "bpr" else epoch_rows(prep, epoch, s.n_neg, s.popular_negatives)

    model = new_model(prep, s)
    best, best_ndcg, stale, plateau, lr = model, -1.0, 0, 0, s.lr
    history = []
    for epoch in range(s.n_epochs):
        rows = epoch_data.get((make_rows, s.loss, s.n_neg, s.popular_negatives, epoch), lambda epoch=epoch: draw(epoch))
        hyper = ncf.Hyper(lr, s.weight_decay, s.batch_size, s.dropout, s.use_confidence)
        model, loss = ncf.train_epoch(
            model, rows, "pairwise" if s.loss == "bpr" else "pointwise", hyper, seed=s.seed + epoch,
            rows_per_block=s.rows_per_block, rows_frozen=True,
        )
        val = full_metrics(model, prep, "validation", ("train",), (s.k,)).first()
        hit, ndcg = (val["hit"], val["ndcg"]) if val else (0.0, 0.0)
        improved = ndcg > best_ndcg
        history.append((epoch, lr, loss, hit, ndcg, improved))
        if improved:
            best, best_ndcg, stale, plateau = model, ndcg, 0, 0
        else:
            stale += 1
            plateau += 1
            if plateau > 2:
                lr, plateau = max(lr / 2, 1e-5), 0
            if stale >= s.patience:
                break
    best.history = history
    return best, history


HISTORY_SCHEMA = "epoch int, lr double, loss double, val_hit double, val_ndcg double, improved boolean"


def train_neural_ranker(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole neural job: core, leave-one-out, per-epoch sampling, NeuMF training, early stopping on validation NDCG@10.

    Writes the best model and its test metrics under ``out_dir``; returns the
    epoch history.
    """
    out = out_dir or fresh_dir(spark, "neural_ranker")
    prep = prepare(spark, data_dir)
    model, history = train_ranker(prep, TrainSettings(kind="neumf", use_content=True))
    ncf.save_model(model, f"{out}/model")
    full_metrics(model, prep).withColumn("protocol", F.lit("full")).write.mode("errorifexists").parquet(f"{out}/test_metrics")
    hist = spark.createDataFrame(history, HISTORY_SCHEMA)
    hist.write.mode("errorifexists").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").orderBy("epoch")


def _one_epoch(spark: SparkSession, data_dir: str, loss: str) -> DataFrame:
    prep = prepare(spark, data_dir)
    s = TrainSettings(kind="neumf", use_content=True, loss=loss, use_confidence=(loss == "bce"))
    model = new_model(prep, s)
    rows = freeze(epoch_triplets(prep, 0) if loss == "bpr" else epoch_rows(prep, 0, s.n_neg))

    def mean_loss(m: ncf.NeuralModel) -> float:
        if loss == "bpr":
            ok = rows.where(F.col("neg_idx").isNotNull()).withColumn("_r", F.monotonically_increasing_id())
            zp = ncf.score_pairs(m, ok.select("_r", "user_idx", F.col("pos_idx").alias("item_idx"))).select("_r", F.col("logit").alias("zp"))
            zn = ncf.score_pairs(m, ok.select("_r", "user_idx", F.col("neg_idx").alias("item_idx"))).select("_r", F.col("logit").alias("zn"))
            d = F.col("zp") - F.col("zn")
            return zp.join(zn, "_r").agg(F.avg(F.greatest(-d, F.lit(0.0)) + F.log1p(F.exp(-F.abs(d))))).first()[0]
        z = F.col("logit")
        per_row = F.col("confidence") * (F.greatest(z, F.lit(0.0)) - F.col("label") * z + F.log1p(F.exp(-F.abs(z))))
        return ncf.score_pairs(m, rows).agg(F.avg(per_row)).first()[0]

    before = mean_loss(model)
    hyper = ncf.Hyper(s.lr, s.weight_decay, s.batch_size, s.dropout, s.use_confidence)
    trained, running = ncf.train_epoch(
        model, rows, "pairwise" if loss == "bpr" else "pointwise", hyper, seed=s.seed, rows_per_block=s.rows_per_block, rows_frozen=True,
    )
    after = mean_loss(trained)
    n = rows.count()
    return spark.createDataFrame(
        [("before", n, float(before)), ("during", n, float(running)), ("after", n, float(after))],
        "stage string, rows long, loss double",
    )


def fit_pointwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """One confidence-weighted cross-entropy epoch of NeuMF on train positives plus four negatives each.

    Returns the mean row loss before, during and after the epoch.
    """
    return _one_epoch(spark, data_dir, "bce")


def fit_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pairwise-ranking (BPR) epoch of NeuMF on (user, positive, unobserved) triplets; loss before, during, after."""
    return _one_epoch(spark, data_dir, "bpr")


# ---------------------------------------------------------------- tuning and comparison

def _trial_settings(rng: random.Random, trial: int) -> TrainSettings:
    return TrainSettings(
        kind="neumf", use_content=True, n_neg=8, n_epochs=15, patience=3,
        lr=10 ** rng.uniform(-4, -2), weight_decay=10 ** rng.uniform(-6, -3),
        dropout=round(rng.randrange(0, 9) * 0.05, 2), gmf_dim=rng.choice([16, 32, 64]), mlp_dim=rng.choice([32, 64, 128]),
        seed=42 + trial,
    )


def tune_neural(spark: SparkSession, data_dir: str, trials: int = 30, parallelism: int = 4, seed: int = 42) -> DataFrame:
    """Seeded random search of NeuMF settings; each trial an early-stopped run scored by its best validation NDCG@10.

    Trials are independent Spark jobs run ``parallelism`` at a time; the
    sampled training rows of each epoch are shared by all trials.  Returns
    every trial, best first.
    """
    prep = prepare(spark, data_dir)
    rng = random.Random(seed)
    settings = [_trial_settings(rng, t) for t in range(trials)]
    shared = EpochRows()

    def run(t: int):
        s = settings[t]
        _, hist = train_ranker(prep, s, shared)
        best = max(hist, key=lambda h: (h[4], -h[0]))
        return (t, s.lr, s.weight_decay, s.dropout, s.gmf_dim, s.mlp_dim, len(hist), best[0], best[4], best[3])

    rows = side_by_side([lambda t=t: run(t) for t in range(trials)], parallelism)
    rows.sort(key=lambda r: (-r[8], r[0]))
    ranked = [(i + 1,) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(
        ranked,
        "rank int, trial int, lr double, weight_decay double, dropout double, gmf_dim int, mlp_dim int, "
        "epochs int, best_epoch int, val_ndcg double, val_hit double",
    )


def mf_as_gmf(prep: Prepared, rank: int = 16) -> ncf.NeuralModel:
    """A biased factorisation of the 0/1 labels (positives plus four sampled negatives) written as a GMF ranker.

    With user vector [p, b_u, 1], item vector [q, 1, b_i], unit weights and
    bias mu, the GMF logit is exactly mu + b_u + b_i + p·q.
    """
    rows = epoch_rows(prep, 0, 4).select("user_idx", "item_idx", "label")
    model = fit_biased_mf(rows.select(F.col("user_idx").alias("user_id"), F.col("item_idx").alias("item_id"), F.col("label").alias("rating")),
                          rank=rank, max_iter=10, reg=0.1, bias_reg=2.0)
    zeros = F.array(*[F.lit(0.0)] * rank)
    users = prep.users.select("user_idx").join(model.users.withColumnRenamed("user_id", "user_idx"), "user_idx", "left").select(
        "user_idx", F.concat(F.coalesce("factors", zeros), F.array(F.coalesce("bias", F.lit(0.0)), F.lit(1.0))).alias("emb")
    )
    items = prep.items.select("item_idx").join(model.items.withColumnRenamed("item_id", "item_idx"), "item_idx", "left").select(
        "item_idx", F.concat(F.coalesce("factors", zeros), F.array(F.lit(1.0), F.coalesce("bias", F.lit(0.0)))).alias("emb")
    )
    shape = ncf.NetShape("gmf", gmf_dim=rank + 2)
    dense = {"head_w": np.ones(rank + 2), "head_b": np.array([float(model.mu)])}
    return ncf.NeuralModel(shape, freeze(users), freeze(items), dense)


def _popularity_as_gmf(prep: Prepared) -> ncf.NeuralModel:
    """Popularity as a GMF ranker: item vector [share], user vector [1]."""
    pop = popularity_scores(prep).join(prep.items, "item_id")
    users = prep.users.select("user_idx", F.array(F.lit(1.0)).alias("emb"))
    items = pop.select("item_idx", F.array(F.col("score")).alias("emb"))
    return ncf.NeuralModel(ncf.NetShape("gmf", gmf_dim=1), users, items, {"head_w": np.ones(1), "head_b": np.zeros(1)})


LEADERBOARD_MODELS = [
    ("gmf", TrainSettings(kind="gmf")),
    ("mlp", TrainSettings(kind="mlp")),
    ("neumf", TrainSettings(kind="neumf")),
    ("neumf_content", TrainSettings(kind="neumf", use_content=True)),
]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model × metric table (4 decimals) under full and sampled leave-one-out on one 3/5-core test split.

    Models: popularity, a biased factorisation of sampled 0/1 labels, and the
    GMF, MLP, NeuMF and NeuMF-with-content rankers, each early-stopped on
    validation NDCG@10.
    """
    prep = prepare(spark, data_dir)
    candidates = sampled_candidates_of(prep)
    shared = EpochRows()
    models = {"popularity": lambda: _popularity_as_gmf(prep), "mf": lambda: mf_as_gmf(prep)}
    models |= {name: lambda s=s: train_ranker(prep, s, shared)[0] for name, s in LEADERBOARD_MODELS}

    def measured(name: str) -> list[DataFrame]:
        model = models[name]()
        both = {"full": full_metrics(model, prep), "sampled": sampled_metrics(model, prep, candidates)}
        return [freeze(metrics.select(F.lit(name).alias("model"), F.lit(protocol).alias("protocol"), "*")) for protocol, metrics in both.items()]

    parts = [part for found in side_by_side([lambda name=name: measured(name) for name in models]) for part in found]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    wide = long.groupBy("model", "protocol").pivot("k", list(KS)).agg(
        F.round(F.first("hit"), 4).alias("hit"), F.round(F.first("ndcg"), 4).alias("ndcg")
    )
    renamed = wide
    for k in KS:
        renamed = renamed.withColumnRenamed(f"{k}_hit", f"hit_at_{k}").withColumnRenamed(f"{k}_ndcg", f"ndcg_at_{k}")
    users = long.groupBy("model", "protocol").agg(F.max("users").alias("users"))
    cols = [f"hit_at_{k}" for k in KS] + [f"ndcg_at_{k}" for k in KS]
    return renamed.join(users, ["model", "protocol"]).select(
        F.lit("3/5 core").alias("core"), "model", "protocol", "users", *cols
    ).orderBy("protocol", "model")


# ---------------------------------------------------------------- serving

def ranker_top_n(model: ncf.NeuralModel, prep: Prepared, n: int = 10) -> DataFrame:
    """Top ``n`` core games per core user that the user has not reviewed, best logit first, with original ids.

    Users are scored block against block with :func:`ncf.tile_logits`; only
    each tile's best ``n`` leave the task.  Content tokens travel as a dense
    0/1 vector over the vocabulary, a catalogue-sized width.
    """
    shape, dense = model.shape, model.dense
    users = model.users.join(prep.users, "user_idx").select(F.col("user_idx").alias("user_id"), "emb")
    items = model.items.join(prep.items, "item_idx").select(F.col("item_idx").alias("item_id"), "emb")
    item_cols = ["emb"]
    if shape.uses_content and model.content is not None:
        width = shape.n_tokens
        hot = model.content.select(
            F.col("item_idx").alias("item_id"),
            F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda t: F.array_contains("token_idx", t).cast("double")).alias("content"),
        )
        items = items.join(hot, "item_id", "left")
        item_cols.append("content")
    seen = prep.split.select(F.col("user_idx").alias("user_id"), F.col("item_idx").alias("item_id")).distinct()

    def score(u: dict, i: dict) -> np.ndarray:
        return ncf.tile_logits(shape, dense, u["emb"], i["emb"], i.get("content"))

    top = blocked_top_n(users, items, seen, score, ["emb"], item_cols, n=n, block_users=512, block_items=2048)
    return (
        top.join(prep.users.select(F.col("user_idx").alias("user_id"), F.col("user_id").alias("_uid")), "user_id")
        .join(prep.items.select(F.col("item_idx").alias("item_id"), F.col("item_id").alias("_iid")), "item_id")
        .select(F.col("_uid").alias("user_id"), "rank", F.col("_iid").alias("item_id"), F.col("score").alias("logit"))
    )


def recommend_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen core games per core user from a NeuMF ranker with content tokens, early-stopped on validation NDCG@10."""
    prep = prepare(spark, data_dir)
    model, _ = train_ranker(prep, TrainSettings(kind="neumf", use_content=True))
    return ranker_top_n(model, prep, n=10)


def recommend_mf_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen core games per core user from a biased factorisation of positives and sampled negatives."""
    prep = prepare(spark, data_dir)
    return ranker_top_n(mf_as_gmf(prep), prep, n=10)
