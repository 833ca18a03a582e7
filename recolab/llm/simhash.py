"""Near duplicates by SimHash: fingerprints that differ in a bit or two meet under shared variants."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recolab.llm.components import connected_components
from recolab.llm.tables import id_and_text, read_table, write_table

#: Words in a shingle.
SHINGLE = 3
#: Seed of the shingles' hashes.
SEED = 42
#: Bits of a fingerprint, and of each of its two segments.
BITS, SEGMENT = 64, 32
#: Bits in which linked fingerprints may differ.
DISTANCE = 2
#: Fingerprints under one variant up to which they are compared with each other; beyond it, their own variants decide.
COMPARED = 256
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes) -> int:
    """For each bit, whether more than half of the hashes of the text's shingles have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *[end + 1 for end in ends[:-1]]]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[SHINGLE - 1 :] or ends[-1:], strict=False)]
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), CHUNK):
        part = np.array(hashes[first : first + CHUNK], np.uint64)
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_buffer().to_pybytes()) for text in batch.column("text").cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])


def _without(bit: int) -> Column:
    """The segment of a fingerprint that holds ``bit``, with a wildcard there, and the bit's number above it."""
    segment = F.shiftrightunsigned("fingerprint", bit - bit % SEGMENT)
    return segment.bitwiseAND(F.lit((1 << SEGMENT) - 1 - (1 << bit % SEGMENT))) + F.lit(bit << SEGMENT)


def _met(different: DataFrame) -> DataFrame:
    """``variant, fingerprint, n`` for each variant that ``n`` fingerprints share, more than one."""
    variants = different.select("fingerprint", F.explode(F.array(*[_without(bit) for bit in range(BITS)])).alias("variant"))
    shared = variants.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark takes the variants for as small as the fingerprints and would broadcast them.
    return write_table(variants.hint("merge").join(shared, "variant"), "shared-variants")


def _compared(met: DataFrame) -> DataFrame:
    """``a, b``: linked fingerprints that share a variant with few others."""
    few = met.where(F.col("n") <= COMPARED)
    close = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= DISTANCE
    both = few.alias("x").join(few.alias("y"), (F.col("x.variant") == F.col("y.variant")) & (F.col("x.fingerprint") < F.col("y.fingerprint")) & close)
    return both.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def _crowded(met: DataFrame) -> DataFrame:
    """``a, b``: the links among fingerprints that share a variant with many others.

    With two wildcards anywhere, what is left is equal for linked fingerprints only,
    at most four of them, so that no group has to be compared.
    """
    many = met.where(F.col("n") > COMPARED).select("fingerprint").distinct()
    pairs = F.array(*[F.lit((1 << i | 1 << j) - (1 << BITS if j == BITS - 1 else 0)) for j in range(BITS) for i in range(j)])
    masked = many.select("fingerprint", F.explode(pairs).alias("wild")).withColumn("rest", F.col("fingerprint").bitwiseAND(F.bitwise_not("wild")))
    alike = masked.groupBy("wild", "rest").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return alike.select("a", F.explode("all").alias("b")).where("a != b")


def linked_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    Fingerprints that differ in two bits or fewer are linked, and ``component_id`` is
    the smallest id among all documents that links connect.  Each fingerprint is cut
    into two segments, of which one differs in a bit at most; with each of its bits
    left out in turn, it shares a variant with that of any linked fingerprint.
    Equal fingerprints are folded first, so a text that a third of all documents share is one row.

    Texts of fewer than three words are one shingle.  Null, empty and blank texts have
    fingerprint 0, which is linked like any other.  Repeated rows repeat results.  Rows
    without an id link others but never name a component, which is null if no row of it has an id.
    """
    signed = write_table(id_and_text(docs).mapInArrow(_sign, "doc_id long, fingerprint long"), "fingerprints")
    different = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    met = _met(different)
    found = connected_components(_compared(met).unionByName(_crowded(met))).select(F.col("node").alias("fingerprint"), "component")
    placed = different.join(found, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return signed.join(placed.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document in the folder, and its component of near duplicates."""
    linked = linked_fingerprints(read_table(spark, data_dir, "documents"))
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
