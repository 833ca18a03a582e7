"""Documents that hold benchmark passages, also with some words exchanged, found by spaced seeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.tables import id_and_text, read_table, write_table
from recolab.llm.texts import BASE, chunks, mix, word_hashes

#: Token positions that a seed compares (1) or ignores (0).  However three of 13 words or four of 16 are exchanged, one of these fits between them.
MASKS = ("111011", "1100001011", "111100001", "11111")
#: Words of the shortest item that is looked for; shorter ones are common phrases.
SHORTEST_ITEM = 8
#: Bits of the filter of benchmark seeds that every task gets: 2 MB, however large the benchmark is.
FILTER_BITS = 24
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, hashes, first words`` of runs of texts, without case and punctuation."""
    for first, last, data, at in chunks(pc.utf8_lower(pc.fill_null(texts, ""))):
        hashes, _, _, begins = word_hashes(data, at, WORD_BYTES)
        yield first, last, hashes, begins


def _seeds(words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: seed hashes, and the number of the word that each starts with."""
    left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(words))
    for number, mask in enumerate(MASKS):
        starts = np.flatnonzero(left >= len(mask))
        value = np.full(len(starts), number + 1, np.uint64)
        for step, used in enumerate(mask):
            if used == "1":
                value = value * np.uint64(BASE) + words[starts + step]
        yield mix(value), starts


def _seed_rows(id_column: str, bits: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``id, pos, seed`` for each seed of each text, or only for those that the filter lets through."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_column)
            for first, _, words, begins in _words(batch.column("text")):
                for seeds, starts in _seeds(words, begins):
                    if bits is not None:
                        low = seeds & np.uint64((1 << FILTER_BITS) - 1)
                        hit = (bits[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        seeds, starts = seeds[hit], starts[hit]
                    text = np.searchsorted(begins, starts, "right") - 1
                    own = ids.take(pa.array(text + first))
                    yield pa.RecordBatch.from_arrays(
                        [own, pa.array((starts - begins[text]).astype(np.int32)), pa.array(seeds.view(np.int64))], [id_column, "pos", "seed"]
                    )

    return rows


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words[a:b].tobytes() for _, _, words, begins in _words(batch.column("text")) for a, b in zip(begins[:-1], begins[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.binary())], ["item_id", "words"])


def _filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each value that the low bits of the seeds take."""
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    marks = seeds.select(F.shiftright(low, 3).cast("int").alias("at"), F.expr("shiftleft(1, CAST(seed & 7 AS INT))").alias("bit"))
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return bits


def best_overlap(equal: np.ndarray, least_share: float) -> tuple[int, int]:
    """Start and end of the stretch with the most equal words, among all in which they make up ``least_share``.

    Equal words score ``1 - least_share`` and different ones ``-least_share``, so that such a stretch has a sum of 0 or more.
    """
    sums = np.concatenate([[0], np.cumsum(equal - least_share)])
    # For each end, the first start whose sum is no higher gives the longest stretch.
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-9)
    same = np.concatenate([[0], np.cumsum(equal)])
    end = int(np.argmax(same - same[starts]))
    inside = np.flatnonzero(equal[starts[end] : end]) + starts[end]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def _verify(least_words: int, least_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare each text with the items its seeds point to, word by word at the offset they give."""

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            ids, hits = batch.column("doc_id").to_pylist(), batch.column("hits")
            for first, last, words, begins in _words(batch.column("text")):
                for text in range(first, last):
                    own, best = words[begins[text - first] : begins[text - first + 1]], {}
                    for hit in hits[text].as_py():
                        item, shift = np.frombuffer(hit["words"], np.uint64), hit["shift"]
                        a, b = max(0, -shift), min(len(item), len(own) - shift)
                        equal = own[a + shift : b + shift] == item[a:b]
                        start, end = best_overlap(equal, least_share)
                        same = int(equal[start:end].sum())
                        if len(item) >= SHORTEST_ITEM and same >= min(least_words, len(item)) and same > best.get(hit["item_id"], (0,))[0]:
                            best[hit["item_id"]] = (same, len(item), a + start + shift, a + end + shift)
                    out += [(ids[text], item, *found) for item, found in best.items()]
            columns = list(zip(*out, strict=True)) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
            names = ["doc_id", "item_id", "n_matched", "n_item_words", "first_word", "end_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return overlaps


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 10, least_share: float = 0.75) -> DataFrame:
    """One row for each document and benchmark item whose texts overlap, with the words matched and their place.

    An overlap has ``least_words`` equal words at equal distances (all words of a
    shorter item), which make up ``least_share`` of its length, so that exchanged
    words don't hide it.  Seeds of up to ten words with ignored positions find the
    places to compare.  Case and punctuation don't count.

    A filter of fixed size keeps seeds that no item has out of the join.  Null and
    empty texts overlap with nothing, and neither do items of fewer than eight words.
    Rows without an id are left out; repeated rows may repeat a result.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL")
    item_seeds = write_table(items.mapInArrow(_seed_rows("item_id", None), "item_id long, pos int, seed long").distinct(), "benchmark-seeds")
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    seeds = docs.mapInArrow(_seed_rows("doc_id", _filter(item_seeds)), "doc_id long, pos int, seed long")
    met = seeds.join(item_seeds.withColumnRenamed("pos", "item_pos"), "seed")
    hits = met.select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct()
    words = items.mapInArrow(_item_words, "item_id long, words binary").distinct()
    by_doc = hits.join(words, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("hits"))
    found = docs.join(by_doc.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "hits")
    schema = "doc_id long, item_id long, n_matched int, n_item_words int, first_word int, end_word int"
    return found.mapInArrow(_verify(least_words, least_share), schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts overlap with no benchmark item."""
    return docs.join(find_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overlap between the folder's documents and its benchmark."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
