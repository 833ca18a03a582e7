"""Benchmark passages, licence notices, toxicity and quality on made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from recolab.llm.decontamination import best_overlap, drop_contaminated, find_overlaps
from recolab.llm.importance_sampling import importance_weights, resample
from recolab.llm.license_scan import align, find_notices
from recolab.llm.quality_rules import drop_rejected, judge_quality
from recolab.llm.toxicity import levenshtein_trie, match_words, score_toxicity
from test_dedup import changed, prose


def test_benchmark_passages_are_found_with_exchanged_words(spark, documents):
    item = prose(30, 20)
    benchmark = spark.createDataFrame([(1, item), (2, prose(30, 21)), (3, None), (None, item), (4, "one two")], "item_id long, text string")
    rows = [(1, f"{prose(50, 22)} {item.upper()}, {prose(9, 23)}"), (2, changed(item, 8)), (3, prose(300, 24)), (4, None), (5, ""), (6, item[: len(item) // 4])]
    docs = documents(rows)
    found = {(r.doc_id, r.item_id): (r.n_matched, r.first_word, r.end_word) for r in find_overlaps(docs, benchmark).collect()}
    assert found == {(1, 1): (30, 50, 80), (2, 1): (27, 0, 30)}
    kept = drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6] and kept.columns == docs.columns
    assert find_overlaps(docs, benchmark.limit(0)).count() == 0


def exchanged(text, places):
    return " ".join(f"other{i}" if i in places else w for i, w in enumerate(text.split()))


def test_overlaps_are_found_however_words_are_exchanged(spark, documents):
    item = prose(31, 25)
    clustered, scattered = exchanged(item, range(12, 21)), exchanged(item, range(3, 31, 4))
    apart = exchanged(item, {*range(6, 10), *range(16, 31)})
    rows = [(1, clustered), (2, scattered), (3, apart), (4, exchanged(item, range(2, 31, 3)))]
    found = {r.doc_id: (r.n_matched, r.first_word, r.end_word) for r in find_overlaps(documents(rows), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert found == {1: (12, 0, 12), 2: (24, 0, 31), 3: (12, 0, 16)}


def test_best_overlap_matches_all_stretches():
    draw = np.random.default_rng(5)
    for _ in range(200):
        equal = draw.random(30) < 0.65
        most = max(equal[a:b].sum() for a in range(30) for b in range(a, 31) if equal[a:b].sum() >= 0.75 * (b - a))
        start, end = best_overlap(equal, 0.75)
        assert equal[start:end].sum() == most >= 0.75 * (end - start)


def test_licence_notices_have_places_and_coverage(documents):
    notice = "Released under the MIT License."
    rows = [(1, f"É {prose(20, 30)}\n{notice}\n"), (2, "released under THE, MIT\nlicense"), (3, prose(100, 31)), (4, None), (5, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: r for r in find_notices(documents(rows)).collect()}
    assert {d: r.license for d, r in found.items()} == {1: "MIT", 2: "MIT", 5: "CC-BY-NC-4.0"}
    assert found[1].excerpt == notice[:-1] == rows[0][1][found[1].start : found[1].end]
    assert found[1].coverage == 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_accepts_words_within_an_edit():
    terms = ["scoundrel", "villain", "rogue", "cad", "rogues"]
    words = ["scoundrel", "scoudrel", "scoundrell", "xcoundrel", "villian", "villan", "rogue", "rogu", "roguess", "cad", "cat", "ca", "scound", "zrogue", "r"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    found = match_words(data, ends - [len(w) for w in words], ends, levenshtein_trie(terms))
    for word, state in zip(words, found, strict=True):
        near = [distance(word, t) for t in terms if distance(word, t) <= (len(t) >= 5)]
        assert (state % 2 if state >= 0 else None) == min(near, default=None), word


def test_toxicity_learns_terms_from_labels(documents, labels):
    # Made-up insults, so that the lexicon must come from the labels.
    rows = [(i, f"{prose(30, i)} {'you grobnak' if i % 3 == 0 else ''} {prose(10, i + 999)}") for i in range(240)]
    docs = documents([*rows, (900, "what a grobnnak"), (901, None), (902, "")])
    scored = {r.doc_id: r for r in score_toxicity(docs, labels([(i, 1, int(i % 3 == 0)) for i, _ in rows])).collect()}
    assert all(scored[i].predicted == (i % 3 == 0) for i, _ in rows)
    assert (scored[900].misspelt > 0, scored[901].predicted, scored[902].predicted) == (True, 0, 0)
    assert {r.predicted for r in score_toxicity(docs, labels([])).collect()} == {0}


def test_toxic_terms_are_found_beside_any_mark_and_with_accents(documents, labels):
    # Made-up insults, so that the lexicon must come from the labels.
    rows = [(i, f"{prose(30, i)} {'you grobnak' if i % 3 == 0 else ''}") for i in range(240)]
    marked = [(900, "“grobnak”"), (901, "«grobnak»"), (902, "grobnak—now"), (903, "a gróbnak…"), (904, "é grobnak’s")]
    found = {r.doc_id: r for r in score_toxicity(documents(rows + marked), labels([(i, 1, int(i % 3 == 0)) for i, _ in rows])).collect()}
    assert [(found[i].abuse > 0, found[i].misspelt > 0, found[i].quoted > 0) for i, _ in marked] == [
        (False, False, True), (False, False, True), (True, False, False), (False, True, False), (True, False, False)
    ]


def test_quality_counts_match_plain_python(documents, labels):
    again = prose(9, 40)
    texts = [None, "", "  \n ", prose(25, 41), f"{again} x {again}", " ".join(["spam"] * 40), "a | b # c\n\na | b # c\nd", f"{prose(40, 42)} é z"]
    found = {r.doc_id: r for r in judge_quality(documents(enumerate(texts)), labels([(3, 1, 0)])).collect()}
    for doc, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


@pytest.fixture(scope="module")
def mixed(documents, labels):
    """Prose, and made-up junk full of symbols; half of the prose is marked as good."""
    rows = [(i, prose(600, i)) for i in range(80)] + [(i, " ".join(w.upper() + "$$$" for w in prose(60, i).split())) for i in range(80, 100)]
    return documents(rows), labels([(i, 1, 0) for i in range(0, 80, 2)])


def test_quality_rules_reject_junk_only(mixed):
    docs, marks = mixed
    kept = drop_rejected(docs, marks)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80)) and kept.columns == docs.columns
    assert drop_rejected(docs, marks.limit(0)).count() == 100
    assert drop_rejected(docs.limit(0), marks).count() == 0


def test_importance_sample_prefers_trusted_text(mixed):
    docs, marks = mixed
    weights = importance_weights(docs, marks)
    drawn = {r.doc_id for r in resample(weights, 0.8).collect()}
    assert drawn == set(range(80))
    assert {r.log_weight for r in importance_weights(docs, marks.limit(0)).collect()} == {0.0}
    assert resample(weights.limit(0), 0.8).count() == 0


def test_words_that_tell_licences_apart_must_match(documents):
    said = {
        "Licensed under the ISC License.": "ISC",
        "Licensed under the Apache License.": "Apache",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the GPL License.": "GPL",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 3.0.": None,
        "Licensed under the Python License.": None,
        "Released under the Unlicense License.": "Unlicense",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
    }
    rows = [(i, f"{prose(20, i)}\n{text}\n{prose(9, i)}") for i, text in enumerate(said)]
    found = {}
    for r in find_notices(documents(rows)).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {i: [name] for i, name in enumerate(said.values()) if name}


def test_alignment_matches_brute_force():
    draw = random.Random(12)
    for _ in range(300):
        template, words = ([draw.choice("abcde") for _ in range(draw.randint(1, 9))] for _ in range(2))
        longest = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
        for i, a in enumerate(template):
            for j, b in enumerate(words):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        matched, first, last = align(template, words, 20)
        assert matched == longest[-1][-1]
        if matched:
            assert words[first] in template and words[last] in template and last - first + 1 >= matched


def test_scan_of_no_documents(documents):
    assert find_notices(documents([])).count() == 0
