"""Ranked search: documents with the same words of the queries are scored once, as one bag."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolab.llm.tables import id_and_text, read_table, write_table
from recolab.llm.texts import chunks, text_bytes, word_hashes

#: Bytes that belong to terms: ASCII digits and letters, and everything beyond ASCII.
IN_TERMS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Bytes of items that are searched for at a time; more of them take more readings of the documents.
ITEMS = 8 << 20
#: Numbers in the matrix by which a task scores some bags for all items.
CELLS = 1 << 22


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the first one's number, the hashes of their terms, and where each text's terms begin."""
    for first, _, data, at in chunks(texts):
        words, _, _, begins = word_hashes(LOWER[data], at, IN_TERMS)
        yield first, words, begins


class Items:
    """Texts to search for: their ids, their vocabulary, and how often each holds which term."""

    def __init__(self, rows: pa.Table):
        named = rows.column("item_id").combine_chunks().dictionary_encode()
        self.ids = named.dictionary
        found = [(np.repeat(np.arange(len(begins) - 1) + first, np.diff(begins)), words) for first, words, begins in _terms(rows.column("text").combine_chunks())]
        owner = named.indices.to_numpy()[np.concatenate([np.zeros(0, np.int64), *[o for o, _ in found]])]
        self.vocabulary, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *[w for _, w in found]]), return_inverse=True)
        held, self.repeats = np.unique(owner.astype(np.int64) * max(1, len(self.vocabulary)) + term, return_counts=True)
        owner, self.terms = np.divmod(held, max(1, len(self.vocabulary)))
        #: The items that have a term, and where the terms of each begin.
        self.items, self.begins = np.unique(owner, return_index=True)


def _bag(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``doc_id, n, bag``: a text's number of terms, and those that items have, in order, with their counts."""
    vocabulary = items.vocabulary

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, begins in _terms(batch.column("text")):
                term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[term] == words
                text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[known]
                held, counts = np.unique(text * len(vocabulary) + term[known], return_counts=True)
                text, term = np.divmod(held, len(vocabulary))
                pairs = np.column_stack([term, counts]).astype(np.uint32).tobytes()
                ends = np.searchsorted(text, np.arange(len(begins))) * 8
                bags = [pairs[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(bags)), pa.array(np.diff(begins)), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"]
                )

    return bag


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms and counts of all bags one after another, and where each bag begins."""
    data, at = text_bytes(bags.cast(pa.large_binary()).view(pa.large_string()))
    term, count = np.ascontiguousarray(data).view(np.uint32).reshape(-1, 2).T.astype(np.int64)
    return term, count, at // 8


def _count_documents(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_entries(batch.column("bag"))[0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["term", "df"])

    return count


def _first(found: list[np.ndarray], limit: int) -> list[np.ndarray]:
    """Of ``item, score, head, key``, the ``limit`` best of each item: highest scores, then smallest heads."""
    item, score, head, key = found
    order = np.lexsort((key, head, -score, item))
    item = item[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return [column[order][place < limit] for column in found]


def _score(items: Items, weights: np.ndarray, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best bags of each task for each item."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 4
        step = max(1, CELLS // (len(weights) + len(items.terms)))
        for whole in batches:
            for first in range(0, len(whole), step):
                batch = whole.slice(first, step)
                term, count, at = _entries(batch.column("bag"))
                row = np.repeat(np.arange(len(batch)), np.diff(at))
                worth = np.zeros((len(weights), len(batch)), np.int64)
                worth[term, row] = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * batch.column("m").to_numpy()[row]))
                scores = np.add.reduceat(worth[items.terms] * items.repeats[:, None], items.begins, axis=0)
                # Only what reaches the last of an item's best so far can be among them.
                lowest = np.zeros(len(items.items), np.int64)
                full = np.bincount(best[0], minlength=len(lowest)) == limit
                lowest[full] = best[1][np.searchsorted(best[0], np.flatnonzero(full), "right") - 1]
                item, at = np.nonzero((scores > 0) & (scores >= lowest[:, None]))
                new = [item, scores[item, at], batch.column("head").to_numpy()[at], batch.column("key").to_numpy()[at]]
                best = _first([np.concatenate(both) for both in zip(best, new, strict=True)], limit)
        ids = items.ids.take(pa.array(items.items[best[0]]))
        yield pa.RecordBatch.from_arrays([ids, *[pa.array(c) for c in best[1:]]], ["item_id", "score", "head", "key"])

    return score


def _search(docs: DataFrame, items: Items, item_type: str, limit: int) -> DataFrame:
    bags = write_table(docs.mapInArrow(_bag(items), "doc_id long, n long, bag binary"), "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    filled = bags.where(F.octet_length("bag") > 0)
    counted = filled.mapInArrow(_count_documents(len(items.vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(len(items.vocabulary), np.int64)
    for term, df in counted.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    measured = filled.withColumn("m", F.expr(f"25 + (75 * n * {n_docs}L) div {max(1, n_terms)}L")).withColumn("key", F.xxhash64("bag", "m"))
    # Documents with one bag have one score, so the first few of them stand for all.
    alike = Window.partitionBy("key", "m", "bag").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = measured.withColumns({"place": F.row_number().over(alike), "head": F.first("doc_id").over(alike)}).where(F.col("place") <= limit)
    members = write_table(members.select("key", "head", "m", F.when(F.col("place") == 1, F.col("bag")).alias("bag"), "doc_id"), "equal-bags")
    heads = members.where("bag IS NOT NULL").select("key", "head", "m", "bag")
    scored = heads.mapInArrow(_score(items, weights, limit), f"item_id {item_type}, score long, head long, key long")

    def ranked(found: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), by)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)

    best = ranked(scored, "head").drop("rank")
    return ranked(best.join(members.select("key", "head", "doc_id"), ["key", "head"]), "doc_id").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``limit`` best documents for each row of ``item_id, text``.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII;
    only A to Z are lower-cased.  A term weighs more the fewer documents hold it, and
    its occurrences count less and less, the more so in longer texts.  Equal scores
    go by ascending id.  Scores are whole numbers and the same on any partitioning.

    Each document shrinks to the items' terms in it.  Documents that are equal then,
    and about equally long, are one bag: it is scored once, and its first documents take its place
    in the ranks.  So copies by the million cost no more than ten.  Items are held in memory in
    blocks of about 8 MB, so their number is not limited.

    Documents without an id, and items without an id or a term, are left out.  Rows
    with the same item id are one item with the terms of all its different texts.
    Each repeated row of a document counts and ranks as a document.
    """
    spark, item_type = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("item_id IS NOT NULL").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEMS + 1
    found = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        held = Items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if len(held.vocabulary):
            found = found.unionByName(_search(docs, held, item_type, limit))
    return found


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of the folder for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
