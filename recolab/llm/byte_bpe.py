"""Byte-level BPE encoding of a corpus in which every distinct word is encoded once, and decoding."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.tables import id_and_text, read_table
from recolab.llm.texts import SliceHash, text_bytes
from recolab.session import shuffle_partitions

#: The split pattern that the vocabulary was trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text whose words are numbered together.
BLOCK = 4 << 20
PACKED = "block long, part int, payload binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*arrays: np.ndarray | bytes) -> bytes:
    parts = [a if isinstance(a, bytes) else a.tobytes() for a in arrays]
    head = np.array([len(arrays), *map(len, parts)], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=9).compress(head + b"".join(parts))


def _unpack(payload: bytes) -> list[memoryview]:
    data = memoryview(zstandard.ZstdDecompressor().decompress(payload))
    count = int(np.frombuffer(data[:8], np.int64)[0])
    ends = 8 * (count + 1) + np.concatenate([[0], np.cumsum(np.frombuffer(data[8 : 8 * (count + 1)], np.int64))])
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all spans, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _explode_words(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the distinct words of each block of texts.

    A block gives one row with the word numbers of its texts in order, and for each
    hash part one row with the block's distinct words of that part.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PATTERN).findall
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.cumsum(np.diff(text_bytes(batch.column("text"))[1])) // BLOCK
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1) if len(batch) else []:
                part = batch.slice(int(rows[0]), len(rows))
                found = [find(text) for text in part.column("text").to_pylist()]
                counts = np.array([len(x) for x in found], np.int64)
                coded = pa.array([w for x in found for w in x], pa.string()).dictionary_encode()
                data, at = text_bytes(coded.dictionary)
                home = (SliceHash(data)(at[:-1], at[1:]) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(home, kind="stable")
                rank = np.empty(len(order), np.uint32)
                rank[order] = np.arange(len(order), dtype=np.uint32)
                ids = part.column("doc_id").cast(pa.int64())
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                texts = _pack(known, ids.fill_null(0).to_numpy(), counts, rank[coded.indices.to_numpy(zero_copy_only=False)])
                out = [(number, -1, texts)]
                lengths = np.diff(at)
                cuts = np.searchsorted(home[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(cuts)):
                    mine = order[cuts[p] : cuts[p + 1]]
                    out.append((number, int(p), _pack(lengths[mine].astype(np.uint32), data[spans(at[mine], lengths[mine])])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)], ["block", "part", "payload"])
                number += 1

    return blocks


def _encode_words(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode the words of a part, each distinct one once, and answer every block in its own order."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        current, known = None, {}
        for batch in batches:
            out = []
            for part, payload in zip(batch.column("part").to_pylist(), batch.column("payload").to_pylist(), strict=True):
                if part != current:
                    current, known = part, {}
                lengths, data = _unpack(payload)
                ends = np.cumsum(np.frombuffer(lengths, np.uint32)).tolist()
                data = bytes(data)
                ids = []
                for start, end in zip([0, *ends], ends, strict=False):
                    word = data[start:end]
                    if (found := known.get(word)) is None:
                        found = known[word] = np.array(encode(word.decode()), np.uint32).tobytes()
                    ids.append(found)
                out.append(_pack(np.array([len(x) // 4 for x in ids], np.uint32), b"".join(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("part"), pa.array(out, pa.binary())], ["block", "part", "payload"])

    return answers


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of each block's words where the words stood."""
    for batch in batches:
        for texts, coded in zip(batch.column("payload"), batch.column("coded"), strict=True):
            known, doc_ids, counts, words = (np.frombuffer(x, t) for x, t in zip(_unpack(texts.as_py()), (bool, np.int64, np.int64, np.uint32), strict=True))
            parts = [_unpack(c["payload"]) for c in sorted(coded.as_py() or [], key=lambda c: c["part"])]
            lengths = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(p[0], np.uint32).astype(np.int64) for p in parts]])
            ids = np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(p[1], np.uint32) for p in parts]])
            starts = np.cumsum(lengths) - lengths
            word_ends = np.concatenate([[0], np.cumsum(counts)])
            out = []
            for a, b in zip(word_ends[:-1], word_ends[1:], strict=True):
                own = words[a:b]
                out.append(ids[spans(starts[own], lengths[own])].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=~known), pa.array(out, pa.binary())], ["doc_id", "ids"])


def _write_blocks(packed: DataFrame, parts: int) -> DataFrame:
    """A table of the warehouse, bucketed by block, so that the texts need no shuffle to meet their words' ids."""
    name = f"text_blocks_{uuid.uuid4().hex}"
    packed.write.format("parquet").option("compression", "zstd").bucketBy(parts, "block").saveAsTable(name)
    return packed.sparkSession.table(name)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's text, as little-endian unsigned 32-bit numbers.

    Words travel to the part that their hash names, where each distinct one is
    encoded once however often it occurs; texts travel as compressed lists of word
    numbers.  A word that makes up a third of the corpus is therefore one row for
    each block of texts.  Memory holds one block of texts, or one part's distinct words.

    Null and empty texts have no ids.  Repeated rows and rows without an id keep a row each.
    """
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)
    packed = _write_blocks(id_and_text(docs).mapInArrow(_explode_words(parts), PACKED), parts)
    words = packed.where("part >= 0").repartition(parts, "part").sortWithinPartitions("part")
    coded = words.mapInArrow(_encode_words(ranks), PACKED).groupBy("block").agg(F.collect_list(F.struct("part", "payload")).alias("coded"))
    blocks = packed.where("part < 0").join(coded.hint("shuffle_hash"), "block", "left").select("payload", "coded")
    return blocks.mapInArrow(_reassemble, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids of each row stand for."""
    tokens = sorted(ranks, key=ranks.get)
    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in tokens], np.int64)
        starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            out = []
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_buffer(), np.uint32)
                out.append(table[spans(starts[own], lengths[own])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: each row's token ids, and the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    coded = decode_documents(encode_documents(docs, ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, and give the digests of its ids and of its decoded bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return digests(decode_documents(encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks))


def digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
