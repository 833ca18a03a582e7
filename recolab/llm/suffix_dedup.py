"""Removal of long byte strings that occur earlier in a corpus, by merging Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolab.llm.tables import id_and_text, read_table, write_table
from recolab.llm.texts import SliceHash, chunks, groups

#: Bytes in the grams whose smallest hash assigns a string to a task.
GRAM = 32
#: Bytes of text whose suffixes are merged at a time.
MERGED = 1 << 20


def anchored_runs(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings that share an anchor: key, content hash, first start and bytes spanned.

    A string's anchor is its gram with the smallest hash, the leftmost of equal
    ones.  It depends on nothing else, so that equal strings always have equal keys.
    """
    count = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if count < 1:
        return none.view(np.uint64), none.view(np.uint64), none, none
    slices = SliceHash(data)
    starts = np.arange(len(data) - GRAM + 1)
    grams = slices(starts, starts + GRAM)
    bits = np.uint64(max(24, len(data).bit_length()))
    low = ((grams >> bits) << bits) | starts.astype(np.uint64)
    covered, wanted = 1, length - GRAM + 1
    while 2 * covered <= wanted:
        low = np.minimum(low[:-covered], low[covered:])
        covered *= 2
    low = np.minimum(low[:count], low[wanted - covered : wanted - covered + count])
    anchors = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.flatnonzero(np.repeat(at[1:], np.diff(at))[:count] - np.arange(count) >= length)
    if not len(whole):
        return none.view(np.uint64), none.view(np.uint64), none, none
    new = np.flatnonzero((np.diff(anchors[whole]) != 0) | (np.diff(whole) != 1)) + 1
    first, last = whole[np.concatenate([[0], new])], whole[np.concatenate([new, [len(whole)]]) - 1]
    return grams[anchors[first]], slices(first, last + length), first, last + length - first


def join_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of the same owner made one."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    begins = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
    group = np.repeat(np.arange(len(begins)), np.diff(np.concatenate([begins, [len(owner)]])))
    step = int(end.max()) + 2  # keeps the running ends of different owners apart
    reach = np.maximum.accumulate(end + group * step)
    new = np.concatenate([[True], (start + group * step)[1:] > reach[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:], [len(owner)]]) - 1
    return owner[new], start[new], reach[last] - group[last] * step


def _find_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of each batch that no earlier text of the batch has, and the spans of those that one has (content null)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for first, _, data, at in chunks(batch.column("text")):
                key, content, start, size = anchored_runs(data, at, length)
                text = np.searchsorted(at, start, "right") - 1
                found.append((key, content, ids[text + first], start - at[text], size))
            if not found:
                continue
            key, content, doc, start, size = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((start, doc, content, key))
            key, content, doc, start, size = (c[order] for c in (key, content, doc, start, size))
            new = np.concatenate([[True], (np.diff(key) != 0) | (np.diff(content) != 0)])[: len(key)]
            head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = (doc > doc[head]) | (start > start[head])
            gone, begin, end = join_spans(doc[later], start[later], (start + size)[later])
            stay = ~later
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([key[stay].view(np.int64), gone])),
                    pa.array(np.concatenate([content[stay].view(np.int64), gone]), mask=np.arange(stay.sum() + len(gone)) >= stay.sum()),
                    pa.array(np.concatenate([doc[stay], gone])),
                    pa.array(np.concatenate([start[stay], begin]).astype(np.int32)),
                    pa.array(np.concatenate([size[stay], end - begin]).astype(np.int32)),
                ],
                ["key", "content", "doc_id", "start", "size"],
            )

    return runs


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sorted suffixes of strings that each end in their own 0; earlier strings' ends sort first."""
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        after = np.full(len(text), -1, np.int64)
        after[:-step] = rank[step:]
        pair = rank * (len(text) + 512) + after + 1
        order = np.argsort(pair)
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


def transform(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of strings: their sorted suffixes, the byte before each (the Burrows-Wheeler transform), and where the suffix with that byte stands.

    Bytes count from 1, and 0 ends a string.
    """
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    text = np.zeros(int(ends[-1]) + 1, np.int32)
    solid = np.ones(len(text), bool)
    solid[ends] = False
    text[solid] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int32) + 1
    order = suffix_order(text, ends)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return order, text[order - 1], place[order - 1]  # before the first string stands the end of the last


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of several shards by their first ``length`` bytes, as far as these repeat.

    Gives the repeated suffixes, numbered through all shards in order, and the block
    of each: suffixes of a block agree in ``length`` bytes.

    After a round that has seen k bytes, the suffixes of all shards stand in the order
    of their first k bytes.  The next one puts the two bytes before each suffix in
    front of it, as the shards' transforms tell them, and deals the longer suffixes out
    by these bytes in their present order.  No suffix is compared or sorted again.
    Blocks split as the rounds go on, which gives common prefixes for free; a suffix
    alone in its block can't repeat any more and leaves the rounds.
    """
    shift = np.cumsum([0, *[len(order) for order, _, _ in shards]])
    letter = np.unique(np.concatenate([letters for _, letters, _ in shards]), return_inverse=True)[1]
    back = np.concatenate([before + first for (_, _, before), first in zip(shards, shift[:-1], strict=True)]).astype(np.int32)
    base = int(letter.max()) + 1
    code = letter[back] * base + letter
    code[(letter == 0) | (letter[back] == 0)] = 0
    steps = [(letter, back)] * (length % 2) + [(code, back[back])] * (length // 2)
    kinds = {id(letter): letter.astype(np.uint16), id(code): code.astype(np.uint16 if base <= 256 else np.int32)}

    suffix, block = np.arange(len(back), dtype=np.int32), np.zeros(len(back), np.int32)
    for codes, jump in steps:
        before = kinds[id(codes)][suffix]
        inner = np.flatnonzero(before)
        inner = inner[np.argsort(before[inner], kind="stable")]
        byte, old = before[inner], block[inner]
        new = np.ones(len(inner) + 1, bool)
        new[1:-1] = (byte[1:] != byte[:-1]) | (old[1:] != old[:-1])
        again = ~(new[:-1] & new[1:])
        suffix, block = jump[suffix[inner[again]]], np.cumsum(new[:-1][again], dtype=np.int32)
    return suffix, block


def repeated_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block, piece and offset of every ``length``-byte string that occurs twice or more in ``pieces``."""
    half = (len(pieces) + 1) // 2
    shards = [transform(part) for part in (pieces[:half], pieces[half:]) if part]
    suffix, block = merge_transforms(shards, length)
    starts = np.cumsum([0, *[len(p) + 1 for p in pieces]])
    place = np.concatenate([order + first for (order, _, _), first in zip(shards, (0, starts[half]), strict=False)])[suffix]
    piece = np.searchsorted(starts, place, "right") - 1
    return block, piece, place - starts[piece]


def _merge_pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of the strings in each piece that occur earlier in another piece of its key."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["key"], MERGED):
            doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy().astype(np.int64)
            block, piece, offset = repeated_windows(table.column("piece").to_pylist(), length)
            owner, place = doc[piece], start[piece] + offset
            order = np.lexsort((place, owner, block))
            block, owner, place = block[order], owner[order], place[order]
            head = np.maximum.accumulate(np.where(np.concatenate([[True], np.diff(block) != 0])[: len(block)], np.arange(len(block)), 0))
            later = (owner > owner[head]) | (place > place[head])
            owner, begin, end = join_spans(owner[later], place[later], place[later] + length)
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(begin.astype(np.int32)), pa.array((end - begin).astype(np.int32))], ["doc_id", "start", "size"])

    return spans


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
            data = text.encode()
            out += [(r["key"], doc, r["start"], data[r["start"] : r["start"] + r["size"]]) for r in runs]
        columns = list(zip(*out, strict=True)) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], ["key", "doc_id", "start", "piece"])


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, start, size``: byte spans covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further left in the same one.
    Spans may overlap.

    Strings go to the task that their anchor names, as runs of neighbouring strings.
    Runs with equal content are folded, first within each batch of texts, so that a
    passage found everywhere arrives once from each batch.  Where an anchor has runs
    that differ, their texts are fetched, and merging their Burrows-Wheeler transforms
    shows which strings they share.
    """
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    runs = docs.mapInArrow(_find_runs(length), "key long, content long, doc_id long, start int, size int").repartition("key")
    place = F.struct("doc_id", "start")
    alike = Window.partitionBy("key", "content")
    anchored = Window.partitionBy("key")
    judged = runs.select(
        "*",
        (F.col("content").isNull() | (place > F.min(place).over(alike))).alias("gone"),
        (F.min("content").over(anchored) != F.max("content").over(anchored)).alias("differ"),
    )
    judged = write_table(judged.where("gone OR differ").drop("content", "differ"), "runs")
    open_runs = judged.where("NOT gone").groupBy("doc_id").agg(F.collect_set(F.struct("key", "start", "size")).alias("runs"))
    texts = docs.join(open_runs.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "runs")
    pieces = texts.mapInArrow(_cut_pieces, "key long, doc_id long, start int, piece binary").repartition("key").sortWithinPartitions("key")
    merged = pieces.mapInArrow(_merge_pieces(length), "doc_id long, start int, size int")
    return judged.where("gone").select("doc_id", "start", "size").unionByName(merged)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data, cut = text.as_py().encode(), spans.values
            if cut is None or not len(cut):
                out.append((len(data), 0, 0, data))
                continue
            start = cut.field("start").to_numpy().astype(np.int64)
            _, start, end = join_spans(np.zeros(len(start), np.int64), start, start + cut.field("size").to_numpy())
            kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)], strict=True))
            out.append((len(data), len(data) - len(kept), len(start), kept))
        columns = zip(*out, strict=True) if out else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each row's text as UTF-8 bytes without its repeated strings: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    See ``repeated_spans`` for what counts as repeated; strings are judged before
    anything is removed.  Null texts count as empty.  Rows without an id, and texts
    shorter than ``length``, stay whole.  Rows that repeat a document's id and text are
    the same document and keep the same bytes.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    joined = id_and_text(docs).join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
