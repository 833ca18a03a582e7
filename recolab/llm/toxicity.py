"""Toxicity scores: a learnt lexicon, matched with typing errors, read in its context."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.tables import id_and_text, read_table, write_table
from recolab.llm.texts import chunks, word_hashes

#: Shortest term that may be misspelt; shorter ones must match exactly.
FUZZY_LENGTH = 5
#: Words on either side of a term that make up its context.
CONTEXT = 8
#: Characters that open or close a quotation.
QUOTES = '"“”„«»'
FEATURES = ("abuse", "misspelt", "quoted", "crowded", "strength")


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter or a digit; all others end a word."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def _code_points(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts as code points, and where each text begins among them."""
    before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), before[at]


def levenshtein_trie(terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One automaton for all words within an edit of a term: character classes, steps, and what each state accepts.

    Its states are sets of (trie node, edits used): the Levenshtein automaton of the
    word being read, run over the trie of the terms.  State 0 is dead and 1 the
    start.  ``accepts`` has the term's number and the edits: ``2 * term + edits``, or -1.
    Characters from the last class on are in no term.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    fuzzy: list[bool] = [False]
    for number, term in enumerate(terms):
        node = 0
        for code in map(ord, term):
            if code not in children[node]:
                children[node][code] = len(children)
                children.append({})
                fuzzy.append(False)
            fuzzy[node] |= len(term) >= FUZZY_LENGTH
            node = children[node][code]
        fuzzy[node] |= len(term) >= FUZZY_LENGTH
        ends[node] = number
    used = sorted({c for node in children for c in node})
    classes = np.zeros(max(used, default=0) + 2, np.int64)
    classes[used] = np.arange(1, len(used) + 1)

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With letters of the term left out."""
        more = {(child, 1) for node, edits in states if not edits and fuzzy[node] for child in children[node].values() if fuzzy[child]}
        every = states | more
        return frozenset(s for s in every if not s[1] or (s[0], 0) not in every)

    def step(states: frozenset[tuple[int, int]], code: int | None) -> frozenset[tuple[int, int]]:
        after = set()
        for node, edits in states:
            if code in children[node]:
                after.add((children[node][code], edits))
            if not edits and fuzzy[node]:
                after.add((node, 1))
                after |= {(child, 1) for child in children[node].values() if fuzzy[child]}
        return closed(after)

    def accepted(states: frozenset[tuple[int, int]]) -> int:
        found = [(edits, ends[node]) for node, edits in states if node in ends and (not edits or len(terms[ends[node]]) >= FUZZY_LENGTH)]
        return 2 * min(found)[1] + min(found)[0] if found else -1

    start = closed({(0, 0)})
    numbers, todo, table, accepts = {frozenset(): 0, start: 1}, [frozenset(), start], [], []
    for states in todo:  # grows while it is read
        row = []
        for code in [None, *used]:
            after = step(states, code)
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
        accepts.append(accepted(states))
    return classes, np.array(table, np.int32), np.array(accepts, np.int32)


def match_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """What the automaton accepts for each word: ``2 * term + edits``, or -1."""
    classes, table, accepts = automaton
    found = np.full(len(starts), -1, np.int32)
    alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
    while len(alive):
        state = table[state, classes[np.minimum(data[at], len(classes) - 1)]]
        at = at + 1
        over = at >= ends[alive]
        found[alive[over]] = accepts[state[over]]
        on = ~over & (state > 0)
        alive, state, at = alive[on], state[on], at[on]
    return found


def _inside_quotes(text: str, at: int) -> bool:
    """Whether an odd number of quotation marks stands before ``at`` in its line."""
    line = text[text.rfind("\n", 0, at) + 1 : at]
    return sum(line.count(q) for q in QUOTES) % 2 == 1


def _describe(automaton: tuple[np.ndarray, np.ndarray, np.ndarray], strengths: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Features of each text: terms used as abuse, misspelt or quoted, the densest context, and the terms' strength."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((len(batch), len(FEATURES)))
            for first, _, data, at in chunks(pc.utf8_lower(batch.column("text"))):
                data, at = _code_points(data, at)
                _, starts, ends, begins = word_hashes(data, at, _letters())
                found = match_words(data, starts, ends, automaton)
                hits = np.flatnonzero(found >= 0)
                owner = np.searchsorted(begins, hits, "right") - 1
                for text in np.unique(owner):
                    own = hits[owner == text]
                    whole = data[at[text] : at[text + 1]].tobytes().decode("utf-32-le")
                    quoted = np.array([_inside_quotes(whole, int(starts[h] - at[text])) for h in own])
                    edits = found[own] % 2 == 1
                    abuse = own[~quoted]
                    crowd = np.searchsorted(abuse, abuse + CONTEXT, "right") - np.searchsorted(abuse, abuse - CONTEXT)
                    strength = strengths[found[own] // 2] * np.where(edits, 0.5, 1.0) * np.where(quoted, 0.25, 1.0)
                    out[first + text] = (
                        np.log1p((~quoted & ~edits).sum()), np.log1p((~quoted & edits).sum()), np.log1p(quoted.sum()), max(crowd, default=1) - 1, np.log1p(strength.sum())
                    )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c) for c in out.T]], ["doc_id", *FEATURES])

    return features


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_lexicon(texts: DataFrame, limit: int) -> list[tuple[str, float]]:
    """Words that toxic texts hold far more often than others, with their log odds, strongest evidence first.

    ``texts`` has ``text, toxic``.  A word's evidence is its likelihood-ratio
    statistic, which must exceed what chance gives among as many words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counts = texts.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
    counts = write_table(counts.where("n > 1"), "toxic-words")
    total = texts.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not total[0] or not total[1] or total[0] == total[1]:
        return []
    rate = total[1] / total[0]
    share = F.col("bad") / F.col("n")
    gain = F.col("bad") * F.log(share / rate) + F.when(share < 1, (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - rate))).otherwise(0)
    odds = F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5)) - float(np.log(rate / (1 - rate)))
    chance = float(np.log(max(counts.count(), 2)))
    strong = counts.where((share > 3 * rate) & (share > 0.5)).select("word", odds.alias("odds"), gain.alias("gain")).where(F.col("gain") > chance)
    return [(r["word"], r["odds"]) for r in strong.orderBy(F.desc("gain"), "word").limit(limit).collect()]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, train_limit: int = 40_000, terms_limit: int = 200, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row, and the features behind the score.

    A lexicon is learnt from labelled documents, of which ``train_limit`` are used at
    most and none that is held out.  Words within an edit of a term count as
    misspelt.  Terms inside quotation marks, and how many stand close together, are
    features of their own, so that a text that quotes abuse differs from one that utters it.

    Null and empty texts have no terms and get the score of such texts.  Without
    labels of both kinds every score is the labels' mean, or 0.  Repeated rows repeat results.
    """
    docs = id_and_text(docs)
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_limit)
    training = write_table(docs.join(F.broadcast(sample), "doc_id"), "toxicity-training")
    lexicon = learn_lexicon(training, terms_limit)
    describe = _describe(levenshtein_trie([w for w, _ in lexicon]), np.array([max(0.0, o) for _, o in lexicon] or [0.0]))
    schema = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = training.select("doc_id", "text").mapInArrow(describe, schema).join(F.broadcast(sample), "doc_id").toPandas()
    mean = float(rows["toxic"].mean()) if len(rows) else 0.0
    if lexicon:
        *weights, intercept = fit_logistic(rows[list(FEATURES)].to_numpy(), rows["toxic"].to_numpy(float)).tolist()
        total = F.lit(intercept)
        for feature, weight in zip(FEATURES, weights, strict=True):
            total = total + F.col(feature) * weight
        score = 1 / (1 + F.exp(-total))
    else:
        score = F.lit(mean)
    scored = docs.mapInArrow(describe, schema).withColumn("score", score)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *FEATURES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the folder."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
