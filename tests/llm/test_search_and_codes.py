"""Ranked search, product codes and SimHash components against brute force on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from recolab.llm.lexical_search import search_documents
from recolab.llm.simhash import COMPARED, _compared, _crowded, _met, fingerprint, linked_fingerprints
from recolab.llm.vector_codes import compress, cover_tree, nearest_entries
from test_dedup import changed, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def ranks(docs, items, limit=10):
    """Every item scored against every document."""
    bags = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs if i is not None]
    total, terms = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = set()
    for item, text in items:
        scored = []
        for doc, bag in bags:
            if bag:
                m = 25 + 75 * sum(bag.values()) * total // terms
                score = 0
                for t in TERM.findall((text or "").translate(UPPER)):
                    if t in bag:
                        score += math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                if score:
                    scored.append((-score, doc))
        found |= {(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(scored)[:limit], 1)}
    return found


@pytest.fixture(scope="module")
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id int, text string")


def test_search_matches_brute_force(documents, items):
    copies = [(i, "Ça va, l'ami?  ça VA") for i in range(500, 540)]
    rows = [(i, prose(5 + i % 60, i)) for i in range(300)] + copies + [(900, None), (901, ""), (902, " .,\n"), (903, "ÇA va " + "word " * 90_000)]
    wanted = [(n, prose(12, n * 7)) for n in range(20)] + [(50, "ça ÇA Va va"), (51, None), (52, "nowhere"), (53, "WORD word[word]`x`")]
    found = {tuple(r) for r in search_documents(documents(rows), items(wanted)).collect()}
    assert found == ranks(rows, wanted)
    assert [d for i, _, d, _ in sorted(found) if i == 50] == list(range(500, 510))


def test_search_of_odd_rows(documents, items):
    rows = [(1, "alpha beta"), (1, "alpha beta"), (None, "alpha"), (2, "beta"), (3, "gamma")]
    found = search_documents(documents(rows), items([(7, "alpha"), (7, "alpha"), (7, "gamma"), (None, "beta")])).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank)] == [(7, 1, 3), (7, 2, 1), (7, 3, 1)]
    assert search_documents(documents([]), items([(1, "alpha")])).count() == 0
    assert search_documents(documents(rows), items([])).count() == 0


def plain_codes(rows, rounds=4):
    """Lloyd's algorithm with every distance computed."""
    rows = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([[math.floor(1024 * float(np.float32(x))) for x in v] for _, v, _ in rows]).reshape(len(rows), 4, -1)
    books, codes = points[:256].copy(), None
    for turn in range(rounds + 1):
        away = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=1)
        for part in range(4):
            for entry in range(len(books)) if turn < rounds else ():
                own = points[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    error = away.min(axis=1).sum(axis=1)
    return {i: (bytes(c.astype(np.uint8)), int(e)) for (i, _, _), c, e in zip(rows, codes, error, strict=True)}, books.transpose(1, 0, 2)


@pytest.fixture(scope="module")
def vectors(spark):
    return lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_codes_match_plain_rounds(vectors, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + spread * draw.normal(size=8)).tolist(), i % 3) for i in range(2500)]
    rows += [(3000 + i, rows[5][1], None) for i in range(800)]
    rows += [(1, None, 1), (2, [None] * 8, 1), (3, [math.nan] * 8, 1), (4, [math.inf] * 8, None)]
    coded, books = compress(vectors(rows).repartition(5))
    wanted, wanted_books = plain_codes(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == wanted
    assert (books == wanted_books).all()


def test_codes_of_odd_tables(vectors):
    assert compress(vectors([]))[0].count() == 0
    few = compress(vectors([(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [1.0, 2.0], None), (2, [], 1)]))[0].collect()
    assert sorted((r.vec_id or 0, r.error) for r in few) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def test_whole_nodes_are_assigned_at_once():
    draw = np.random.default_rng(4)
    points = np.round(np.concatenate([draw.normal(c, 5, (500, 3)) for c in (0, 1000)]))
    order, nodes = cover_tree(points)
    start, end, entry = nearest_entries(points[order], nodes, np.array([[0.0] * 3, [1000.0] * 3]))
    assert len(start) < 10 and sorted(np.repeat(entry, end - start).tolist()) == [0] * 500 + [1] * 500


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(UPPER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def lowest_reachable(nodes):
    """For each (name, number): the smallest name among all that steps of up to two bits reach."""
    home = dict.fromkeys((n for _, n in nodes))
    for start in home:
        if home[start] is None:
            todo, home[start] = [start], start
            while todo:
                here = todo.pop()
                for other in home:
                    if home[other] is None and (here ^ other).bit_count() <= 2:
                        home[other] = start
                        todo.append(other)
    lowest = {}
    for name, number in sorted(nodes):
        lowest.setdefault(home[number], name)
    return {name: lowest[home[number]] for name, number in nodes}


def test_fingerprints_and_components_match_brute_force(documents):
    base = [prose(60, i) for i in range(12)]
    rows = [(i + 1, changed(base[i % 12], 20 + i)) for i in range(120)] + [(200, "One  TWO"), (201, "one\ttwo"), (202, None), (203, ""), (204, "é x   É"), (205, "w " * 200_000)]
    found = {r.doc_id: r for r in linked_fingerprints(documents(rows)).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == lowest_reachable(list(prints.items()))


def test_components_of_odd_rows(documents):
    found = linked_fingerprints(documents([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "lonely")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert linked_fingerprints(documents([])).count() == 0


def test_links_in_crowded_groups_match_brute_force(spark):
    draw = random.Random(6)
    near = {draw.getrandbits(64)}
    while len(near) < 6 * COMPARED:
        near.add(draw.choice(sorted(near)) ^ 1 << draw.randrange(32) ^ 1 << draw.randrange(32))
    near |= {n ^ 1 << 40 for n in list(near)[:9]} | {draw.getrandbits(64) for _ in range(50)}
    signed = spark.createDataFrame([(n - (n >> 63 << 64),) for n in near], "fingerprint long")
    met = _met(signed)
    assert met.where(f"n > {COMPARED}").count()

    def roots(edges):
        home = {n: n for n in near}

        def root(n):
            while home[n] != n:
                n = home[n]
            return n

        for a, b in edges:
            home[max(root(a), root(b))] = min(root(a), root(b))
        return {n: root(n) for n in near}

    edges = [(r.a % 2**64, r.b % 2**64) for r in _compared(met).unionByName(_crowded(met)).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in edges)
    assert roots(edges) == roots([(a, b) for a in near for b in near if a < b and (a ^ b).bit_count() <= 2])


def test_fingerprint_of_one_shingle():
    assert fingerprint(b"A b") % 2**64 == xxhash.xxh64(b"a b", seed=42).intdigest()
    assert fingerprint(b" \n") == 0
