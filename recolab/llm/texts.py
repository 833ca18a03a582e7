"""Whole Arrow batches of texts as arrays of word hashes.

A batch of texts is one buffer of bytes.  Prefix sums of the bytes, weighted by the
powers of an odd number, give the hash of any slice as a difference of two of them,
so that all words of a batch are hashed without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
#: Bytes of text that are hashed at a time; a longer text is hashed alone.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SliceHash:
    """Hashes of slices of a byte array; equal slices have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (and the last ends).  Nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, data, offsets`` for runs of whole texts of about ``CHUNK`` bytes."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK, "right")) - 1)
        yield first, last, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word, and the number of each text's first word (and of the last text's end).

    Words end at white space and at the ends of texts.
    """
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SPACES[data] if keep is None else ~keep[data]
    begins = ~gap[:-1]
    begins[1:] &= gap[:-2]
    inner = at[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] |= ~gap[inner]
    starts = np.flatnonzero(begins)
    ends_at = ~gap[:-1] & gap[1:]
    ends_at[inner[inner > 0] - 1] |= ~gap[inner[inner > 0] - 1]
    ends = np.flatnonzero(ends_at) + 1
    return SliceHash(data)(starts, ends), starts, ends, np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of the text of each.

    A text of fewer words, but one at least, is one shingle.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - first[:-1][text]
    length = counts[text]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(words), np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + np.where(position + k < length, padded[k : k + len(words)], np.uint64(0))
    whole = (position + size <= length) | (position == 0)
    return mix(out[whole]), text[whole]


def groups(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 0) -> Iterator[pa.Table]:
    """Whole groups of equal ``keys`` from batches sorted by them, at least ``least`` bytes at a time.

    Each table begins and ends at a change of the keys, so that a group is never cut.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        cut = 0
        if size >= least:
            same = np.ones(len(batch) - 1, bool)
            for key in keys:
                column = batch.column(key)
                same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            breaks = np.flatnonzero(~same) + 1
            joined = bool(held) and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
            if held and not joined:
                breaks = np.concatenate([[0], breaks])
            if len(breaks):
                cut = int(breaks[-1])
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size = [], 0
        held.append(batch.slice(cut))
        size += held[-1].nbytes
    if held:
        yield pa.Table.from_batches(held)
