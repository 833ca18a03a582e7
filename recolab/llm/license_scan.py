"""Licence notices in documents: winnowed fingerprints find them, and a banded alignment measures them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from recolab.llm.tables import id_and_text, read_table
from recolab.llm.texts import SliceHash, chunks

#: How notices name each licence; the longer name of two that fit is taken.
NAMES = {
    "MIT": ["the MIT License", "the MIT/X11 License"],
    "ISC": ["the ISC License"],
    "Apache": ["the Apache License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "GPL": ["the GPL License", "the GNU GPL", "the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2 License", "the GPL 2.0 License"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3 License", "the GPL 3.0 License"],
    "LGPL": ["the LGPL License", "the GNU LGPL", "the GNU Lesser General Public License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPL 2.1 License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPL 3.0 License"],
    "AGPL": ["the AGPL License", "the GNU AGPL", "the GNU Affero General Public License"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL 3.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the MPL 2.0 License"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the EPL 2.0 License"],
    "BSL-1.0": ["the Boost Software License, version 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense License", "the terms of the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "the CC0 1.0 License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
PHRASES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}."]
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Passages of the licences' own texts, and the notices that they ask for.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "GPL-2.0": [_GNU.format("General Public License", 2)],
    "GPL-3.0": [_GNU.format("General Public License", 3)],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", 3)],
    "AGPL-3.0": [_GNU.format("Affero General Public License", 3)],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work"],
}
TEMPLATES = {name: [p.format(form) for form in forms for p in PHRASES] + PASSAGES.get(name, []) for name, forms in NAMES.items()}
#: Words that tell licences apart: a notice has those of its template and no others, however well the rest fits.
TELLING = frozenset(
    "mit isc apache bsd gnu gpl gplv2 gplv3 lgpl agpl general lesser affero library mozilla mpl eclipse epl boost zlib unlicense "
    "cc cc0 by sa nc nd creative attribution sharealike noncommercial noderivatives simplified new clause 0 1 2 3 4 5".split()
)
#: Letters and digits in a fingerprint, and fingerprints of which the smallest is kept.
GRAM, WINDOW = 10, 6
#: Words by which a document's wording may drift from the template's.
BAND = 6
SOLID = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
FOUND = "doc_id long, license string, coverage double, n_matched int, start int, end int, excerpt string"


def winnow(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts and the byte where each starts; white space and punctuation don't count.

    Any ``GRAM + WINDOW - 1`` letters and digits that two texts share give both an equal fingerprint.
    """
    places = np.flatnonzero(SOLID[data])
    solid = data[places]
    size = len(solid) - GRAM - WINDOW + 2
    if size < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.arange(len(solid) - GRAM + 1)
    hashes = SliceHash(solid)(starts, starts + GRAM)
    low = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).argmin(axis=1) if size < 4096 else _lowest(hashes, size)
    chosen = np.unique(np.arange(size) + low)
    return hashes[chosen], places[chosen]


def _lowest(hashes: np.ndarray, size: int) -> np.ndarray:
    """How far from each window's start its smallest hash is."""
    best, where = hashes[:size].copy(), np.zeros(size, np.int64)
    for step in range(1, WINDOW):
        other = hashes[step : step + size]
        less = other < best
        best[less], where[less] = other[less], step
    return where


def tokens(text: str) -> list[tuple[str, int, int]]:
    return [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text)]


def align(template: list[str], words: list[str], band: int) -> tuple[int, int, int]:
    """The most words of ``template`` that occur in ``words`` in order, and where the first and last of them stand.

    Word ``i`` of the template is only compared with those at most ``band`` from word ``i`` of ``words``.
    """
    # best[j]: (matched, -first, last) after the words up to j
    best: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i - band), min(len(words), i + band + 1)):
            options = [best.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0))]
            if words[j] == word:
                matched, first, _ = best.get(j - 1, (0, 0, 0))
                options.append((matched + 1, first if matched else -j, j))
            row[j] = max(options)
        best = row
    matched, first, last = max(best.values(), default=(0, 0, 0))
    return matched, -first, last


class Index:
    """The templates' fingerprints, sorted, each with its template and the word it starts in."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        self.tokens = [tokens(text) for texts in templates.values() for text in texts]
        self.telling = [TELLING.intersection(w for w, _, _ in own) for own in self.tokens]
        found = []
        for number, text in enumerate(text for texts in templates.values() for text in texts):
            data = np.frombuffer(text.lower().encode(), np.uint8)
            starts = np.array([len(text[:s].encode()) for _, s, _ in self.tokens[number]])
            for value, place in zip(*winnow(data, np.array([0, len(data)])), strict=True):
                found.append((int(value), number, int(np.searchsorted(starts, place, "right")) - 1))
        found.sort()
        self.values = np.array([f[0] for f in found], np.uint64)
        self.where = [f[1:] for f in found]
        self.low = np.zeros(1 << 16, bool)
        self.low[(self.values & np.uint64(0xFFFF)).astype(np.int64)] = True

    def lookup(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``number of the hash, template, word`` for each fingerprint that a template has."""
        maybe = np.flatnonzero(self.low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        left, right = (np.searchsorted(self.values, hashes[maybe], side) for side in ("left", "right"))
        for k in np.flatnonzero(right > left):
            for entry in range(left[k], right[k]):
                yield int(maybe[k]), *self.where[entry]


def notices(text: str, hits: list[tuple[int, int, int]], index: Index, least: float) -> list[tuple[str, float, int, int, int]]:
    """``licence, coverage, words, start, end`` of the notices near ``hits``: byte, template and word of a fingerprint.

    Where notices overlap, the one with more words stays, then the better covered one.
    """
    words = tokens(text)
    ends = np.cumsum([len(c.encode()) for c in text]) if not text.isascii() else None
    starts = np.array([s if ends is None or not s else int(ends[s - 1]) for _, s, _ in words])
    tried, found = set(), []
    for byte, template, word in hits:
        begin = int(np.searchsorted(starts, byte, "right")) - 1 - word
        if (template, begin // BAND) in tried:
            continue
        tried.add((template, begin // BAND))
        wanted = [w for w, _, _ in index.tokens[template]]
        begin = max(0, begin)
        near = words[begin : begin + len(wanted) + BAND]
        if not index.telling[template].issubset(w for w, _, _ in near):
            continue
        matched, first, last = align(wanted, [w for w, _, _ in near], BAND)
        if matched >= least * len(wanted) and index.telling[template] == TELLING.intersection(w for w, _, _ in near[first : last + 1]):
            found.append((matched, matched / len(wanted), index.names[template], near[first][1], near[last][2]))
    kept: list[tuple[int, float, str, int, int]] = []
    for one in sorted(found, key=lambda f: (-f[0] * f[1], -f[1], f[2], f[3])):
        if all(one[3] >= k[4] or one[4] <= k[3] for k in kept):
            kept.append(one)
    return [(name, cover, matched, a, b) for matched, cover, name, a, b in sorted(kept, key=lambda k: k[3])]


def find_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_coverage: float = 0.8) -> DataFrame:
    """One row for each licence notice in each text: its licence, share of the template's words, and place.

    ``start`` and ``end`` count characters, and ``excerpt`` is the text between
    them.  A notice has ``least_coverage`` of the template's words in order, with
    at most a few others between, and all words that tell licences apart.  Templates must hold 15 letters or digits.  Texts
    are searched whole, each within one task and without a shuffle.

    Null and empty texts hold no notice.  Repeated rows repeat their notices, and rows without an id keep theirs.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)
        for batch in batches:
            ids, texts, out = batch.column("doc_id"), batch.column("text"), []
            for first, _, data, at in chunks(pc.ascii_lower(texts)):
                hashes, places = winnow(data, at)
                hits: dict[int, list[tuple[int, int, int]]] = {}
                for k, template, word in index.lookup(hashes):
                    text = int(np.searchsorted(at, places[k], "right")) - 1
                    hits.setdefault(text, []).append((int(places[k] - at[text]), template, word))
                for text, own in hits.items():
                    whole = texts[first + text].as_py()
                    for name, cover, matched, a, b in notices(whole, own, index, least_coverage):
                        out.append((ids[first + text].as_py(), name, cover, matched, a, b, whole[a:b]))
            columns = list(zip(*out, strict=True)) if out else [[]] * 7
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
            names = ["doc_id", "license", "coverage", "n_matched", "start", "end", "excerpt"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return id_and_text(docs).mapInArrow(scan, FOUND)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the folder's documents."""
    return find_notices(read_table(spark, data_dir, "documents"))
