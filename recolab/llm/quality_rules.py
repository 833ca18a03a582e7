"""Quality rules: plain counts of junk, then a log-likelihood ratio between trusted and raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.llm.tables import bind, id_and_text, read_table

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window whose repetition within a text counts.
WINDOW = 8


def words(text: Column) -> Column:
    """Maximal runs of anything but ASCII white space, in order."""
    return F.array_remove(F.split(text, SPACE), "")


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all windows in order."""

    def positions(ranked: Column) -> Column:
        """Where the repeated windows start, from (hash, start) in ascending order."""
        twin = F.filter(
            F.sequence(F.lit(0), F.size(ranked) - 1),
            lambda j: F.get(ranked, j)["h"].eqNullSafe(F.get(ranked, j - 1)["h"]) | F.get(ranked, j)["h"].eqNullSafe(F.get(ranked, j + 1)["h"]),
        )
        return F.sort_array(F.transform(twin, lambda j: F.get(ranked, j)["i"]))

    def total(starts: Column) -> Column:
        """Each window adds the words that the next one does not cover."""
        steps = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bind(bind(ranked, positions), total)


def _repeated_words(tokens: Column) -> Column:
    windows = F.when(
        F.size(tokens) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(tokens, i, WINDOW))),
    )
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(F.lit(0).cast("long")))


def base_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the whole row as ``document``, the word list, and the counts that need nothing but the text."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("document"))
        .withColumn("tokens", words(text))
        .select(
            "doc_id",
            "document",
            "tokens",
            F.size("tokens").cast("long").alias("n_words"),
            F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(F.col("tokens")), F.lit(0)).cast("long").alias("n_repeat_words"),
        )
    )


def gram_buckets(tokens: Column, buckets: int) -> Column:
    """Hash buckets of the character n-grams around the breaks between words.

    Each is made of the last two characters of a word and the first two of the
    next.  They tell scripts, casing, punctuation and word endings apart, with
    one n-gram for each word.
    """
    return F.transform(
        tokens,
        lambda w, i: F.pmod(F.xxhash64(F.substring(w, -2, 2), F.substring(F.get(tokens, i + 1), 1, 2)), F.lit(buckets)).cast("int"),
    )


def trusted_ids(labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` documents marked as good, chosen by the hash of their id."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def gram_weights(docs: DataFrame, labels: DataFrame, buckets: int, trusted_limit: int, smoothing: float) -> DataFrame:
    """One row: ``weights``, the log ratio of each bucket's share in trusted text to its share in all text."""
    trusted = F.broadcast(trusted_ids(labels, trusted_limit).withColumn("trusted", F.lit(1)))
    grams = id_and_text(docs).withColumn("tokens", words(F.col("text"))).join(trusted, "doc_id", "left")
    counts = (
        grams.select(F.explode_outer(gram_buckets(F.col("tokens"), buckets)).alias("bucket"), F.coalesce("trusted", F.lit(0)).alias("trusted"))
        .where("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("target"))
    )
    listed = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", F.struct("raw", "target")))).alias("by_bucket"),
        F.coalesce(F.sum("raw"), F.lit(0)).alias("n_raw"),
        F.coalesce(F.sum("target"), F.lit(0)).alias("n_target"),
    )
    spread = smoothing * buckets

    def share(count: Column, total: Column) -> Column:
        return (F.coalesce(count, F.lit(0)) + smoothing) / (total + spread)

    ratio = F.transform(
        F.sequence(F.lit(0), F.lit(buckets - 1)),
        lambda b: bind(F.element_at("by_bucket", b), lambda c: F.log(share(c["target"], F.col("n_target")) / share(c["raw"], F.col("n_raw")))),
    )
    return listed.select(F.when(F.col("n_target") > 0, ratio).otherwise(F.array_repeat(F.lit(0.0), buckets)).alias("weights"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = -0.25,
    buckets: int = 4096,
    trusted_limit: int = 50_000,
    smoothing: float = 1.0,
) -> DataFrame:
    """One row per row of ``docs`` with its counts, its ``score``, whether it is ``kept``, and itself as ``document``.

    ``score`` is the mean, over a text's n-grams, of the log ratio between the
    n-gram's share in trusted text (documents that ``labels`` marks as good) and
    its share in the whole corpus.  Texts under ``threshold`` are rejected, and so
    are those that the counts fail: fewer than 20 words, or over 30 % of the words
    in repeated windows.

    Null and empty texts have no words and are rejected.  Without trusted text
    every score is 0, so that only the counts decide.  Repeated rows give repeated
    results.  The only table sent to every
    executor has ``trusted_limit`` ids at most, and the weights are ``buckets`` numbers.
    """
    weights = gram_weights(docs, labels, buckets, trusted_limit, smoothing).scalar()
    scored = base_counts(docs).withColumn("grams", gram_buckets(F.col("tokens"), buckets)).withColumn("weights", weights)
    total = F.aggregate("grams", F.lit(0.0), lambda a, b: a + F.get("weights", b))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        scored.withColumn("score", F.when(F.col("n_words") > 0, total / F.col("n_words")).otherwise(F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("tokens", "grams", "weights")
    )


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged."""
    # A filter would be pushed below the counts and repeat them within itself, for each word.
    return judge_quality(docs, labels).select(F.inline(F.when(F.col("kept"), F.array("document"))))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the folder by the quality rules."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
