"""Repeated strings, lines and documents against brute force on small rows."""

import random

from pyspark.sql import functions as F

from recolab.llm.components import connected_components
from recolab.llm import line_dedup
from recolab.llm.jaccard_join import keep_one_each, near_duplicates, prefix_length
from recolab.llm.line_dedup import dedup_lines, drop_repeated_lines
from recolab.llm.suffix_dedup import remove_repeats

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(900)]


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def changed(text, every):
    """The text with one word in ``every`` exchanged."""
    return " ".join("zzz" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def without_earlier(rows, length):
    seen, kept = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return kept


def test_repeated_strings_match_brute_force(documents):
    base, other = prose(80, 1), prose(90, 2)
    rows = [(1, base), (2, base), (3, other + "\n" + base[50:300]), (4, changed(base, 25)), (5, None), (6, ""), (7, "ab" * 300)]
    rows += [(8, "é" * 90), (9, "x" + "é" * 90), (10, other[:99]), (11, other[:100]), (12, prose(4000, 3)), (13, prose(4000, 3)[7000:9000])]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(rows)).collect()}
    assert found == without_earlier(rows, 100)


def test_repeated_strings_of_odd_rows(documents):
    text = prose(60, 4)
    rows = remove_repeats(documents([(1, text), (1, text), (None, text)])).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]
    assert remove_repeats(documents([])).count() == 0


def test_lines_keep_their_first_copy(documents):
    line, near, short = prose(40, 5), changed(prose(40, 5), 30), "The end."
    rows = [(1, f"{line}\n\n{short}"), (2, f"{prose(30, 6)}\n{near}\n{short}"), (3, line), (4, None), (5, ""), (6, f"{short}\n{short}\n \n")]
    freed = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(documents(rows)).collect()}
    assert freed == {1: (rows[0][1], 0), 2: (prose(30, 6), 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: (" \n", 2)}
    kept = dedup_lines(documents(rows))
    assert kept.columns == documents([]).columns
    assert {r.doc_id: r.n_chars for r in kept.collect()} == {1: len(rows[0][1]), 2: len(prose(30, 6)), 4: None, 5: 0}
    assert drop_repeated_lines(documents([])).count() == 0


def test_documents_may_have_a_column_of_removed_lines(documents):
    docs = documents([(1, "one line here"), (2, "one line here\nand another")]).withColumn("n_removed", F.lit(99))
    assert {r.doc_id: r.n_removed for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: 1}
    assert {(r.doc_id, r.text, r.n_removed) for r in dedup_lines(docs).collect()} == {(1, "one line here", 99), (2, "and another", 99)}


def test_near_lines_of_a_common_template_are_all_found(documents):
    draw, template = random.Random(8), prose(14, 9)
    own = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(4)) for _ in range(1500)]
    lines = [f"{template} {o}" for o in own]
    copies = [f"{line[:-1]}#" for line in lines[:300]]
    freed = {r.doc_id: r.n_removed for r in drop_repeated_lines(documents(enumerate(lines + copies))).collect()}
    assert sum(freed[i] for i in range(1500)) == 0
    assert sum(freed[i] for i in range(1500, 1800)) >= 297


def test_short_lines_are_compared_too(documents):
    lines = ["Subscribe newsletter today!", "Subscribe newsletter today.", "Read more here!", "Read more here.", "Read less", "abcdefgh", "abcdefghi", "abcd", "abce"]
    freed = {r.doc_id: r.n_removed for r in drop_repeated_lines(documents(enumerate(lines))).collect()}
    assert sorted(i for i, n in freed.items() if n) == [1, 3, 6]


def test_near_lines_are_found_whatever_words_differ(documents):
    draw = random.Random(10)
    lines = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(15)] for _ in range(200)]
    copies = [["#" + word[1:] if i % 5 == 2 else word for i, word in enumerate(line)] for line in lines]
    freed = {r.doc_id: r.n_removed for r in drop_repeated_lines(documents(enumerate(map(" ".join, lines + copies)))).collect()}
    assert sum(freed[i] for i in range(200)) == 0
    assert sum(freed[i] for i in range(200, 400)) >= 190


def test_sketches_leave_only_near_lines_to_compare(spark):
    draw, base = random.Random(12), prose(50, 13).split()

    def copy(changes):
        line = list(base)
        for i in draw.sample(range(len(line)), changes):
            line[i] = draw.choice(VOCABULARY)
        return " ".join(line)

    lines = [copy(i % 12) for i in range(150)]
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    near = {(i, j) for j in range(150) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    texts = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    members = line_dedup._sketches(texts, texts.select("node")).withColumns({"component": F.col("node"), "band": F.lit(1)})
    listed = [tuple(r) for r in line_dedup._pairs(members, "band", line_dedup._may_be_near(0.8)).collect()]
    assert near <= set(listed)
    assert len(listed) < 1.5 * len(near) < 150 * 149 / 4


def test_near_duplicates_match_exact_comparison(documents):
    base = prose(200, 7)
    rows = [(10, base), (11, base), (12, changed(base, 100)), (13, changed(base, 60)), (14, changed(base, 12)), (15, prose(200, 8))]
    rows += [(16, "two words"), (17, "two words"), (18, None), (19, "")]

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {t: shingles(t) for _, t in rows}

    def linked(a, b):
        both = sets[a] | sets[b]
        return a != b and both and len(sets[a] & sets[b]) >= 0.8 * len(both)

    found = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    for doc, text in rows:
        assert found[doc].n_links == sum(bool(linked(text, other)) for other in {t for _, t in rows if t is not None})
    assert [found[i].class_id for i in range(10, 20)] == [10, 10, 10, 10, 14, 15, 16, 16, 18, 18]
    assert sorted(r.doc_id for r in keep_one_each(documents([*rows, (10, base)])).collect()) == [10, 14, 15, 16, 18]
    assert near_duplicates(documents([])).count() == 0


def test_prefix_is_shortened_until_recall_is_met():
    assert prefix_length(0.8, 0.999) < prefix_length(0.8, 0.9) <= prefix_length(0.95, 0.9)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
