"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.tables import read_table, write_table
from recolab.operators.indexing import global_position


def _pick(index: Column, values: list[int]) -> Column:
    return F.get(F.array(*[F.lit(int(v)) for v in values]), index)


def _per_shard(df: DataFrame, shards: int) -> list[int]:
    counts = {r["shard"]: r["n"] for r in df.groupBy("shard").agg(F.sum("n").cast("long").alias("n")).collect()}
    return [counts.get(k, 0) for k in range(shards)]


def _propagate(members: DataFrame, shards: int, quotas: list[int], sizes: list[int], turn: int) -> DataFrame:
    """One round over ``grp, shard, n``: each group's rows ask to join the shard that holds most of it.

    A shard takes about as many as its quota has room for once its own leavers are
    gone; which rows must wait, and which of equally good shards a group prefers, is
    drawn anew in each round.
    """
    home = members.groupBy("grp").agg(F.max_by("shard", F.struct("n", F.xxhash64("grp", "shard", F.lit(turn)))).alias("target"))
    asked = members.join(home, "grp")
    moving = asked.where("shard != target")
    arrivals = _per_shard(moving.select(F.col("target").alias("shard"), "n"), shards)
    leavers = _per_shard(moving, shards)
    share = [min(1.0, max(0, quotas[k] - sizes[k] + leavers[k]) / arrivals[k]) if arrivals[k] else 1.0 for k in range(shards)]
    lot = F.pmod(F.xxhash64("grp", "shard", F.lit(turn)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    accepted = lot < F.get(F.array(*[F.lit(x) for x in share]), F.col("target"))
    return asked.select("grp", "shard", F.when(accepted, F.col("target")).otherwise(F.col("shard")).alias("next"))


def propagate_labels(linked: DataFrame, shards: int, quotas: list[int], rounds: int) -> DataFrame:
    """``grp, start, shard``: where the rows of a group that began in shard ``start`` end up.

    ``linked`` has ``grp, shard, n``: how many rows of each group begin in each shard.
    Only linked rows count towards a quota here, since rows without links can give way.
    """
    state = write_table(linked.select("grp", F.col("shard").alias("start"), "shard", "n"), "labels")
    sizes = _per_shard(state, shards)
    for turn in range(rounds):
        now = state.groupBy("grp", "shard").agg(F.sum("n").alias("n"))
        moves = _propagate(now, shards, quotas, sizes, turn)
        state = write_table(state.join(moves, ["grp", "shard"]).select("grp", "start", F.col("next").alias("shard"), "n"), "labels")
        sizes = _per_shard(state, shards)
    return state.select("grp", "start", "shard")


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 4) -> DataFrame:
    """One row per row of ``docs``: its ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The law is ``rows``: row counts of any two shards differ by one at most, and
    ``slot`` numbers the rows of a shard from 0 without gaps.  Documents with equal
    texts are linked, through their text and not in pairs.  Rows start in the shard
    that the hash of their id names, then linked rows move to the shard that holds
    most of their neighbours while it has room.  At the end the other rows fill the
    free slots in order: first groups larger than a shard, which so spread over few
    shards, then rows without links.  ``members`` counts the rows with the same text.

    Null texts count as empty, with size 1.  Repeated rows are rows of their own.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("grp"),
        F.pmod(F.xxhash64(F.col("doc_id"), F.lit("shard")), F.lit(shards)).cast("int").alias("shard"),
    )
    rows = write_table(rows, "sharding")
    starts = rows.groupBy("grp", "shard").agg(F.count(F.lit(1)).alias("n"))
    total = sum(_per_shard(starts, shards))
    quotas = [total // shards + (k < total % shards) for k in range(shards)]
    groups = starts.groupBy("grp").agg(F.sum("n").alias("members")).where("members > 1")
    fitting = starts.join(groups.where(F.col("members") <= total // shards), "grp").drop("members")
    moved = propagate_labels(fitting, shards, quotas, rounds).select("grp", F.col("start").alias("shard"), F.col("shard").alias("to"))

    placed = rows.join(moved, ["grp", "shard"], "left").join(groups, "grp", "left").select(
        "doc_id", "size", "text_crc32", "grp", F.coalesce("to", F.lit(shards)).alias("shard"), F.coalesce("members", F.lit(1)).alias("members")
    )
    order = [F.col("shard").asc(), F.col("members").desc(), F.col("grp").asc(), F.col("doc_id").asc(), F.col("text_crc32").asc()]
    return _fill(global_position(placed, order, "position"), shards, quotas)


def _fill(ranked: DataFrame, shards: int, quotas: list[int]) -> DataFrame:
    """Send the rows beyond each quota, in order, to the free slots of the shards.

    Rows that have no shard yet are in one more, of quota 0.
    """
    quotas = [*quotas, 0]
    held = _per_shard(ranked.select("shard", F.lit(1).alias("n")), shards + 1)
    before = [sum(held[:k]) for k in range(shards + 1)]
    over = [max(0, h - q) for h, q in zip(held, quotas, strict=True)]
    over_before = [sum(over[:k]) for k in range(shards + 1)]
    free = [max(0, q - h) for h, q in zip(held, quotas, strict=True)]
    free_before = [sum(free[:k]) for k in range(shards + 1)]

    slot = F.col("position") - _pick(F.col("shard"), before)
    extra = slot - _pick(F.col("shard"), quotas) + _pick(F.col("shard"), over_before)
    target = F.coalesce(*[F.when((free[k] > 0) & (extra < free_before[k] + free[k]), F.lit(k)) for k in range(shards)], F.lit(0))
    surplus = slot >= _pick(F.col("shard"), quotas)
    return ranked.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.when(surplus, target).otherwise(F.col("shard")).cast("int").alias("shard"),
        F.when(surplus, extra - _pick(target, free_before) + _pick(target, held)).otherwise(slot).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "members",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document of the folder into one of eight shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
