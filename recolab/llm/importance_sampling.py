"""Importance resampling: documents drawn as if from the text that is trusted."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.functions.hashing import seeded_uniform
from recolab.llm.quality_rules import trusted_ids
from recolab.llm.tables import id_and_text, read_table
from recolab.llm.texts import BASE, SliceHash, chunks, mix, word_hashes
from recolab.operators.indexing import global_position

#: Bytes in a character n-gram.
GRAM = 4


def _grams(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first, bucket, text`` of all n-grams: runs of four bytes, single words and pairs of words."""
    for first, _, data, at in chunks(texts):
        starts = np.arange(max(0, len(data) - GRAM + 1))
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        inside = text[starts] == text[starts + GRAM - 1] if len(starts) else np.zeros(0, bool)
        starts = starts[inside]
        words, _, _, begins = word_hashes(data, at)
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        paired = owner[1:] == owner[:-1]
        pairs = mix(words[:-1] * np.uint64(BASE) + words[1:])[paired]
        hashes = np.concatenate([SliceHash(data)(starts, starts + GRAM), words, pairs])
        yield first, (hashes % np.uint64(buckets)).astype(np.int64), np.concatenate([text[starts], owner, owner[1:][paired]])


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for first, bucket, text in _grams(batch.column("text"), buckets):
                raw += np.bincount(bucket, minlength=buckets)
                target += np.bincount(bucket[trusted[text + first]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])

    return counts


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> np.ndarray:
    """For each bucket, the log of its share of n-grams in trusted text over that in all text."""
    marked = id_and_text(docs).join(F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left")
    marked = marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = marked.mapInArrow(_count(buckets), "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    found = counts.toPandas()
    raw, target = np.ones(buckets), np.ones(buckets)
    raw[found["bucket"]] += found["raw"]
    target[found["bucket"]] += found["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum()) if target.sum() > buckets else np.zeros(buckets)


def _weigh(ratios: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(len(batch))
            for first, bucket, text in _grams(batch.column("text"), len(ratios)):
                if len(text):
                    part = np.bincount(text, ratios[bucket])
                    sums[first : first + len(part)] += part
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums)], ["doc_id", "log_weight"])

    return weights


def importance_weights(docs: DataFrame, labels: DataFrame, buckets: int = 1 << 15, trusted_limit: int = 50_000) -> DataFrame:
    """``doc_id, log_weight`` for each row: how much likelier its n-grams are in trusted text than in the corpus.

    Both models count n-grams by hash bucket: the corpus model over every document,
    the trusted one over those that ``labels`` marks as good, of which
    ``trusted_limit`` are used at most.  Empty and null texts weigh 0, and so does
    every text if nothing is trusted.
    """
    ratios = log_ratios(docs, trusted_ids(labels, trusted_limit), buckets)
    return id_and_text(docs).mapInArrow(_weigh(ratios), "doc_id long, log_weight double")


def resample(weights: DataFrame, share: float, seed: int = 17) -> DataFrame:
    """The ``share`` of rows with the largest log weight plus Gumbel noise.

    This draws rows without replacement, each in proportion to its weight.  The noise
    comes from the id's hash, so that a rerun draws the same rows.
    """
    noise = -F.log(-F.log(seeded_uniform(seed, "doc_id") + F.lit(2.0**-60)))
    ranked = global_position(weights.withColumn("draw", F.col("log_weight") + noise), [F.col("draw").desc(), F.col("doc_id").asc()], "place")
    return ranked.where(F.col("place") < round(share * weights.count())).drop("place")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the folder's documents, as large a share of them as the labels call good."""
    labels = read_table(spark, data_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(importance_weights(read_table(spark, data_dir, "documents"), labels), 1.0 if share is None else share)
