"""Near-duplicate documents: a MinHash LSH forest proposes them, and exact word shingles decide."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.components import connected_components
from recolab.llm.tables import id_and_text, read_table, write_table
from recolab.llm.texts import SliceHash, chunks, groups, mix, shingle_hashes, text_bytes, word_hashes

#: Words in a shingle.
SHINGLE = 5
#: Prefix trees of the forest, and MinHash values on the way from a root to a leaf.
TREES, DEPTH = 14, 6
#: Bytes of text that one side of a comparison holds at most, about.
TILE = 4 << 20
#: Shared shingles that are compared at a time.
COLUMNS = 4096


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix by which the forest finds ``recall`` of the pairs at ``threshold``.

    A pair of that similarity shares d values of a tree with probability threshold**d.
    Starting at the leaves, the prefix is shortened until enough pairs meet in some tree.
    """
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each text, its size, and its MinHash values tree by tree (null without words)."""
    seeds = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first, last, data, at in chunks(batch.column("text")):
            words, _, _, begins = word_hashes(data, at)
            shingles, owner = shingle_hashes(words, begins, SHINGLE)
            filled, starts = np.unique(owner, return_index=True)
            values = np.zeros((last - first, TREES * DEPTH), np.uint32)
            for k, seed in enumerate(seeds):
                if len(filled):
                    values[filled, k] = np.minimum.reduceat(((shingles * seed) >> np.uint64(32)).astype(np.uint32), starts)
            signed = np.isin(np.arange(last - first), filled)
            whole = SliceHash(data)(at[:-1], at[1:])
            turned = mix(SliceHash(data[::-1])(len(data) - at[1:], len(data) - at[:-1]) + np.diff(at).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(whole.view(np.int64)),
                    pa.array(turned.view(np.int64)),
                    pa.array(np.diff(at)),
                    pa.array([row.tobytes() if ok else None for row, ok in zip(values, signed, strict=True)], pa.binary()),
                ],
                ["doc_id", "k1", "k2", "size", "signature"],
            )


def _branches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``rep, branch``: for each tree, the hash of a text's prefix of ``length`` values."""

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = text_bytes(batch.column("signature").cast(pa.large_binary()).view(pa.large_string()))
            values = data.view(np.uint32).reshape(-1, TREES, DEPTH).astype(np.uint64)
            value = np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(values), 1))
            for k in range(length):
                value = mix(value + values[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("rep").to_numpy(), TREES)), pa.array(value.ravel().view(np.int64))], ["rep", "branch"])

    return branches


def _shared(a: np.ndarray, shingles: np.ndarray, rows: int, split: int) -> np.ndarray:
    """How many shingles each text before ``split`` shares with each one after it (with every text if there is no split)."""
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count > 1
    column = (np.cumsum(common) - 1)[column][common[column]] if len(column) else column
    a = a[common[np.unique(shingles, return_inverse=True)[1]]] if len(a) else a
    left, right = (split or rows), (rows - split)
    total = np.zeros((left, right), np.float32)
    order = np.argsort(column, kind="stable")
    a, column = a[order], column[order]
    for low in range(0, int(common.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        holds = np.zeros((rows, min(COLUMNS, int(common.sum()) - low)), np.float32)
        holds[a[here], column[here] - low] = 1
        total += holds[:left] @ holds[split:].T
    return total


def _roots(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node that it is connected with."""
    root = np.full(len(links), -1)
    for node in range(len(links)):
        if root[node] < 0:
            edge = np.zeros(len(links), bool)
            edge[node] = True
            while edge.any():
                root[edge] = node
                edge = links[edge].any(axis=0) & (root < 0)
    return root


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text of a tile: how many texts of the other side it links with, and one text it is connected with."""

    def tile(reps: np.ndarray, side: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = []
        for first, _, data, at in chunks(texts):
            words, _, _, begins = word_hashes(data, at)
            shingles, owner = shingle_hashes(words, begins, SHINGLE)
            found.append(np.unique(np.rec.fromarrays([owner + first, shingles], names="text,shingle")))
        every = np.concatenate(found)
        sizes = np.bincount(every["text"], minlength=len(reps))
        split = int((side == 0).sum()) % len(reps)
        both = _shared(every["text"], every["shingle"], len(reps), split)
        near = both >= threshold * (sizes[: len(both), None] + sizes[None, split:] - both) - 1e-3
        links = np.zeros((len(reps), len(reps)), bool)
        links[: len(both), split:] = near
        links |= links.T
        np.fill_diagonal(links, False)
        return reps, links.sum(axis=0), reps[_roots(links)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["grp", "i", "j"]):
            again = [np.diff(table.column(k).to_numpy()) == 0 for k in ("grp", "i", "j", "side", "rep")]
            table = table.filter(pa.array(np.concatenate([[True], ~np.all(again, axis=0)])))  # repeated rows of a document
            keys = [table.column(k).to_numpy() for k in ("grp", "i", "j")]
            new = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
            reps, side = table.column("rep").to_numpy(), table.column("side").to_numpy()
            texts = table.column("text").combine_chunks()
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(table)], strict=True):
                found = tile(reps[a:b], side[a:b], texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["rep", "n_links", "root"])

    return compare


def _tiles(docs: DataFrame, texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The texts of each candidate group, dealt into blocks, once for every block to compare with."""
    members = candidates.select(F.col("node").alias("rep"), F.col("component").alias("grp")).join(texts.select("rep", "size"), "rep")
    blocks = members.groupBy("grp").agg(F.ceil(F.sum("size") / TILE).cast("int").alias("blocks"))
    dealt = members.join(blocks, "grp").select("rep", "grp", "blocks", F.pmod(F.xxhash64("rep"), F.greatest("blocks", F.lit(1))).cast("int").alias("block"))
    own = docs.withColumnRenamed("doc_id", "rep").join(dealt.hint("shuffle_hash"), "rep")
    other = own.select("rep", "grp", "text", "block", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)).alias("other"))
    return other.select(
        "grp", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"), "rep", "text"
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, text_id, n_links``.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity
    of ``threshold`` or more.  ``n_links`` counts the different texts that a text is
    linked with, and ``class_id`` is the smallest id among all documents that links
    and equal texts connect.  ``text_id`` is the smallest id with the same text.

    Equal texts are folded first.  The forest then finds ``recall`` of the pairs at the
    threshold and more of those above.  Texts that meet in a tree make candidate
    groups, without any list of pairs; groups are compared exactly, in tiles of bounded
    size, so that a group may be of any size.

    Texts of fewer than five words are one shingle.  Null and empty texts count as
    equal to each other and link with nothing.  Rows without an id get a class only
    if another row has their text.  Repeated rows repeat results.
    """
    docs = id_and_text(docs)
    signed = write_table(docs.mapInArrow(_sign, "doc_id long, k1 long, k2 long, size long, signature binary"), "signatures")
    texts = signed.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), F.max("size").alias("size"), F.any_value("signature").alias("signature"))
    texts = texts.where("rep IS NOT NULL")
    branches = write_table(
        texts.where("signature IS NOT NULL").select("rep", "signature").mapInArrow(_branches(prefix_length(threshold, recall)), "rep long, branch long"), "branches"
    )
    heads = branches.groupBy("branch").agg(F.min("rep").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = branches.join(heads, "branch").where("rep != b").select(F.col("rep").alias("a"), "b")
    once = docs.where("doc_id IS NOT NULL")
    tiles = _tiles(once, texts, connected_components(met)).repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j", "side", "rep")
    compared = write_table(tiles.mapInArrow(_compare(threshold), "rep long, n_links long, root long"), "links")
    links = compared.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("rep"), "component")
    judged = texts.select("k1", "k2", "rep").join(links, "rep", "left").join(classes, "rep", "left")
    return signed.select("doc_id", "k1", "k2").join(judged, ["k1", "k2"], "left").select(
        "doc_id", F.coalesce("component", "rep").alias("class_id"), F.col("rep").alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, and every row without an id."""
    heads = near_duplicates(docs, threshold).where("doc_id = class_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    heads = write_table(heads, "class-heads")
    single = docs.join(heads.where("n = 1"), "doc_id", "left_semi")
    repeated = docs.join(heads.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document in the folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
