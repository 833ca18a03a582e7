"""Product codes of vectors: Lloyd's algorithm on cover trees, in whole numbers throughout."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.tables import read_table, write_table

#: Parts of a vector, each with a codebook of its own.
PARTS = 4
#: Entries of a codebook.
ENTRIES = 256
#: Steps into which 1.0 is cut.
SCALE = 1024
#: Scaled components end here, so that every squared distance is exact in a double.
LARGEST = 1 << 21
#: A tree as it is stored: the places of its points in their row, the points, and its nodes.
STORED = pa.list_(pa.struct([("place", pa.binary()), ("points", pa.binary()), ("nodes", pa.binary())]))
#: Vectors in a tree.  Planting takes time in the square of it, walking gains by it.
TREE = 1024


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: the usable vectors with scaled components, all equally long."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))))
    kept = vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", "label", whole.alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    return kept.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))


def _nearby(points: np.ndarray, reach: float) -> np.ndarray:
    """Deals points to centres, none within ``reach`` of another: the first point left over is always the next centre."""
    centre, left = np.empty(len(points), np.int64), np.arange(len(points))
    count = 0
    while len(left):
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= reach
        centre[left[near]] = count
        left, count = left[~near], count + 1
    return centre


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points in the tree, and its nodes: first point, end, first child, end of children, squared radius.

    A node covers a run of points, of which the first is its centre.  Its children's
    centres lie over half its radius apart, and each covers what is closer to it than that.
    """
    order = np.arange(len(points))
    nodes = [[0, len(points), 0, 0, 0]]
    at = 0
    while at < len(nodes):
        start, end = nodes[at][:2]
        own = order[start:end]
        away = ((points[own] - points[own[0]]) ** 2).sum(axis=1).max() if end - start > 1 else 0
        if away:
            centre = _nearby(points[own], away / 4)
            order[start:end] = own[np.argsort(centre, kind="stable")]
            ends = start + np.cumsum(np.bincount(centre))
            nodes[at][2:] = len(nodes), len(nodes) + len(ends), int(away)
            nodes += [[a, b, 0, 0, 0] for a, b in zip([start, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        at += 1
    return order, np.array(nodes, np.int64)


def nearest_entries(points: np.ndarray, nodes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the tree's points with one nearest entry, the first of equally near ones: start, end and entry.

    A whole node goes to the entry nearest to its centre if the second nearest is
    farther by more than the node's diameter; the children of all others are asked next.
    """
    runs, front = [], np.array([0])
    weights = (book**2).sum(axis=1)
    while len(front):
        start, end, child, last_child, radius = nodes[front].T
        centres = points[start]
        away = (centres**2).sum(axis=1)[:, None] + weights - 2 * (centres @ book.T)
        best = away.argmin(axis=1)
        two = np.sqrt(np.partition(np.column_stack([away, np.full(len(away), np.inf)]), 1, axis=1)[:, :2])
        # The small number stands above the rounding of the square roots.
        sure = (radius == 0) | (two[:, 1] - two[:, 0] > 2 * np.sqrt(radius) + 1e-6)
        runs.append(np.stack([start[sure], end[sure], best[sure]]))
        front = np.concatenate([np.zeros(0, np.int64), *[np.arange(a, b) for a, b in zip(child[~sure], last_child[~sure], strict=True)]])
    start, end, entry = np.concatenate(runs, axis=1)
    order = np.argsort(start)
    return start[order], end[order], entry[order]


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of vectors: who they are, and a tree for each of their parts."""
    for whole in batches:
        for first in range(0, len(whole), TREE):
            batch = whole.slice(first, TREE)
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), PARTS, -1)
            grown = [(part, *cover_tree(part)) for part in vectors.transpose(1, 0, 2)]
            members = pa.StructArray.from_arrays([batch.column("vec_id"), batch.column("label")], ["vec_id", "label"])
            trees = [{"place": order.astype(np.int32).tobytes(), "points": part[order].astype(np.int32).tobytes(), "nodes": nodes.tobytes()} for part, order, nodes in grown]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), members), pa.array([trees], STORED)], ["members", "trees"])


def _walk(row: list[dict], books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """For each part: the places of the points in their row, the points, and their runs of nearest entries."""
    for tree, book in zip(row, books, strict=True):
        points = np.frombuffer(tree["points"], np.int32).reshape(-1, books.shape[2]).astype(np.float64)
        yield np.frombuffer(tree["place"], np.int32), points, nearest_entries(points, np.frombuffer(tree["nodes"], np.int64).reshape(-1, 5), book)


def _sum_up(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The points of each entry, counted and added up: ``cell, total``, for cells of (part, entry, component or count)."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            for row in batch.column("trees"):
                for total, (_, points, (start, end, entry)) in zip(totals, _walk(row.as_py(), books), strict=True):
                    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points.astype(np.int64), axis=0)])
                    np.add.at(total, entry, np.column_stack([sums[end] - sums[start], end - start]))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    return sum_up


def _encode(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's code, a byte for each part, and its squared distance from what the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, row in zip(batch.column("members"), batch.column("trees"), strict=True):
                codes, error = np.zeros((len(members), PARTS), np.uint8), np.zeros(len(members), np.int64)
                for part, (place, points, (start, end, entry)) in enumerate(_walk(row.as_py(), books)):
                    nearest = np.repeat(entry, end - start)
                    codes[place, part] = nearest
                    error[place] += ((points - books[part][nearest]) ** 2).sum(axis=1).astype(np.int64)
                written = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([*members.values.flatten(), written, pa.array(error)], ["vec_id", "label", "code", "error"])

    return encode


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """The parts of the ``ENTRIES`` vectors with the smallest ids, by part, entry and component."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    width = len(first[0]["vector"]) if first else 0
    return np.array([r["vector"] for r in first], np.float64).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)


def compress(vectors: DataFrame, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable row of ``vec_id, embedding, label``, and the codebooks.

    Each of four parts of a vector is replaced by the number of the nearest of 256
    entries, learnt from all vectors in ``rounds`` rounds.  Components are cut into
    steps of 1/1024, and all sums are whole numbers, so the result does not depend on
    how the rows lie in partitions.  Trees are planted once, next to the vectors, and
    walked in every round; only sums of each entry are shuffled.

    Rows without a vector, or with a null, infinite or not-a-number component, are
    left out.  Missing components of shorter vectors count as 0, and scaled components
    end at 2 097 152 on either side.  Repeated rows, and rows without an id or a
    label, are rows like others; ids that are missing come last.
    """
    vectors = write_table(whole_numbers(vectors.select("vec_id", "embedding", "label")), "whole-vectors")
    schema = {f.name: f.dataType.simpleString() for f in vectors.schema}
    who = f"vec_id: {schema['vec_id']}, label: {schema['label']}"
    books = first_codebooks(vectors)
    trees = vectors.mapInArrow(_plant, f"members array<struct<{who}>>, trees array<struct<place: binary, points: binary, nodes: binary>>")
    trees = write_table(trees, "cover-trees")
    for _ in range(rounds if books.size else 0):
        totals = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        for cell, total in trees.mapInArrow(_sum_up(books), "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            totals.flat[cell] = total
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books).astype(np.float64)
    return trees.mapInArrow(_encode(books), f"{who}, code binary, error long".replace(": ", " ")), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector in the folder, with its error, that of its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, data_dir, "embeddings"))
    coded = write_table(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
