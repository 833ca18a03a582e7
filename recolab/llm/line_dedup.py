"""Removal of lines that repeat across a corpus, word for word or nearly so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolab.llm.components import connected_components
from recolab.llm.tables import bind, id_and_text, read_table, write_table

HAS_WORD = r"[^\x20\x09-\x0D]"
#: Length, in characters, of the runs that propose near copies.
RUN = 8
#: Parts of the range of hashes; the smallest hash in each is one MinHash value.
PARTS = 16
#: Each band joins the MinHash values at these steps from its own number, so that two bands have one value in common at most.
BAND_STEPS = (0, 1, 4, 6)
#: Runs of a line that are looked at for its smallest hashes, about.
LOW = 48
#: Lengths, in characters, of the shingles that the final comparison counts.
SHINGLE = 5
#: Lines of a family up to which their sketches are compared pair by pair; lines of larger ones must share a rare shingle first.
LISTED = 8192
#: 64-bit words in the sketch of a line's shingles.
WORDS = 16


def _banded(docs: DataFrame, bands: int) -> DataFrame:
    """``k1, band``: hashes of groups of each line's MinHash values; lines that share one may be near copies.

    The values are taken over all runs of ``RUN`` characters; a shorter line is repeated up to that length.
    """
    # Two bytes a character, so that each run is found without a scan.
    wide, size = F.col("wide"), F.length("wide")
    lines = _lines(docs).select(F.xxhash64("line").alias("k1"), F.encode("line", "UTF-16BE").alias("wide"))
    wide = lines.select("k1", F.when(size < 2 * RUN, F.rpad(wide, F.lit(2 * RUN), wide)).otherwise(wide).alias("wide"))
    runs = wide.select("k1", size.alias("size"), "wide", F.explode(F.sequence(F.lit(1), size - 2 * RUN + 1, F.lit(2))).alias("at"))
    hashed = runs.select("k1", "size", "at", F.xxhash64(F.substring("wide", F.col("at"), F.lit(2 * RUN))).alias("hash"))
    value = F.shiftrightunsigned("hash", 33)
    # Higher hashes are hardly ever the smallest of their part.  The first runs stay, since a line may repeat a few runs all along.
    low = hashed.where((value * F.col("size") < 2 * LOW * 2**31) | (F.col("at") <= 2 * PARTS)).select("k1", value.cast("int").alias("value"), F.col("hash").bitwiseAND(PARTS - 1).alias("part"))
    smallest = low.groupBy("k1").agg(*[F.min(F.when(F.col("part") == i, F.col("value"))).alias(f"v{i}") for i in range(PARTS)])
    # An empty part takes the value of the next one, going round at the end.
    filled = smallest.select("k1", *[F.coalesce(*[F.col(f"v{(i + j) % PARTS}") for j in range(PARTS)]).alias(f"v{i}") for i in range(PARTS)])
    keys = [F.xxhash64(F.lit(b), *[F.col(f"v{(b + step) % PARTS}") for step in BAND_STEPS]) for b in range(bands)]
    return filled.select("k1", F.explode(F.array(*keys)).alias("band"))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, pos, line`` for each line that holds a word."""
    # The outer form, since the plain one splits each text once more to leave out empty lists.
    split = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("pos", "line"))
    return split.where(F.col("line").rlike(HAS_WORD))


def _shingles(line: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` characters; a shorter line is one shingle."""
    wide = F.encode(line, "UTF-16BE")  # two bytes a character, so that each shingle is found without a scan
    starts = F.sequence(F.lit(0), F.greatest((F.length(wide) / 2).cast("int") - SHINGLE, F.lit(0)))
    return bind(wide, lambda w: F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.substring(w, i * 2 + 1, F.lit(2 * SHINGLE))))))


def _jaccard(a: Column, b: Column) -> Column:
    def of_sets(both: Column) -> Column:
        x, y = both["x"], both["y"]
        return bind(F.size(F.array_intersect(x, y)), lambda n: n / (F.size(x) + F.size(y) - n))

    return bind(F.struct(_shingles(a).alias("x"), _shingles(b).alias("y")), of_sets)


def _met(docs: DataFrame, bands: int) -> DataFrame:
    """``k1, band, head``: each line that shares a band, with the first of the band."""
    banded = _banded(docs, bands)
    by_band = Window.partitionBy("band").orderBy("k1")
    placed = banded.select("k1", "band", F.first("k1").over(by_band).alias("head"), F.lag("k1").over(by_band).alias("before"), F.lead("k1").over(by_band).alias("after"))
    return write_table(placed.where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after"), "line-bands")


def _candidates(met: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pairs of lines that share a band: each line with the first of its band."""
    pairs = met.where("k1 != head").select("k1", F.col("head").alias("other")).distinct()
    left = firsts.select("k1", F.col("first").alias("a"))
    right = firsts.select(F.col("k1").alias("other"), F.col("first").alias("b"))
    return write_table(pairs.join(left, "k1").join(right, "other").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "line-pairs")


def _texts(docs: DataFrame, met: DataFrame, firsts: DataFrame) -> DataFrame:
    """``node, line`` for the first place of each line that shares a band."""
    nodes = firsts.join(met.select("k1").distinct(), "k1", "left_semi")
    wanted = write_table(nodes.groupBy("first.doc_id").agg(F.collect_set("first.pos").alias("at")), "near-places")
    found = docs.join(wanted, "doc_id").select("doc_id", F.explode("at").alias("pos"), F.split("text", "\n").alias("lines"))
    texts = found.select(F.struct("doc_id", "pos").alias("node"), F.get("lines", F.col("pos")).alias("line"))
    return write_table(texts.dropDuplicates(["node"]), "near-lines")


def _near_lines(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose lines have a Jaccard similarity of ``threshold`` or more."""
    left = texts.select(F.col("node").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("node").alias("b"), F.col("line").alias("line_b"))
    compared = pairs.join(left, "a").join(right, "b")
    return compared.where(_jaccard(F.col("line_a"), F.col("line_b")) >= threshold).select("a", "b")


def _unsettled(met: DataFrame, firsts: DataFrame, near: DataFrame) -> DataFrame:
    """``family, node, component, n`` of the lines in bands where some pair was not compared and is not connected either.

    Bands whose first lines are connected make one family of ``n`` lines.
    """
    crowded = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 2")  # in smaller bands, all pairs were compared
    members = met.join(crowded.select("band"), "band").join(firsts.select("k1", F.col("first").alias("node")), "k1")
    component = F.coalesce("component", "node").alias("component")
    members = write_table(members.join(near, "node", "left").select("band", "node", component, (F.col("k1") == F.col("head")).alias("leads")), "crowded-lines")
    bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.when(F.col("leads"), F.col("component"))).alias("family"))
    families = members.join(bands.where("low != high").select("band", "family"), "band").select("family", "node", "component").distinct()
    families = write_table(families, "line-families")
    return families.join(families.groupBy("family").agg(F.count(F.lit(1)).alias("n")), "family")


def _sketches(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``node, size, s0, s1, ...``: how many shingles each of ``lines`` has, and their sketch.

    Each shingle flips one bit of the sketch.  Shingles that two lines share flip the same
    bits, so their sketches differ in no more bits than there are shingles that only one of them has.
    """
    each = texts.join(lines, "node").select("node", F.explode(_shingles(F.col("line"))).alias("shingle"))
    word = F.col("shingle").bitwiseAND(WORDS - 1)
    bit = F.expr("shiftleft(1L, CAST(shiftrightunsigned(shingle, 58) AS INT))")
    return each.groupBy("node").agg(F.count(F.lit(1)).alias("size"), *[F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0))).alias(f"s{i}") for i in range(WORDS)])


def _may_be_near(threshold: float) -> Column:
    """Whether ``x`` and ``y``, of different components, differ in so few bits of their sketches that they can be near."""
    differ = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(1, WORDS)), F.bit_count(F.col("x.s0").bitwiseXOR(F.col("y.s0"))))
    return (F.col("x.component") < F.col("y.component")) & (differ <= (F.col("x.size") + F.col("y.size")) * ((1 - threshold) / (1 + threshold)) + 1e-6)


def _pairs(lines: DataFrame, key: str, condition: Column) -> DataFrame:
    """``a, b``: the pairs of ``lines`` with the same ``key`` for which the condition on ``x`` and ``y`` holds."""
    both = lines.alias("x").join(lines.alias("y"), (F.col(f"x.{key}") == F.col(f"y.{key}")) & condition)
    return both.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def _by_rare_shingles(texts: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: all pairs of ``lines`` from different components that may have a Jaccard similarity of ``threshold`` or more.

    Two sets that are so similar share one of the few rarest shingles of each.  Lines of
    one template differ in their rare shingles, so that hardly any others meet.
    """
    sets = texts.join(lines.select("node"), "node").select("node", _shingles(F.col("line")).alias("has"))
    each = write_table(sets.select("node", F.explode("has").alias("shingle")), "line-shingles")
    ranked = each.join(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
    ordered = ranked.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("order"))
    size = F.size("order")
    # The small number keeps rounding from shortening the list.
    rarest = ordered.select("node", F.posexplode(F.slice("order", F.lit(1), size - F.ceil(size * threshold - 1e-6).cast("int") + 1)).alias("at", "one"))
    keys = rarest.join(lines, "node").select("one.shingle", (F.col("size") - F.col("at")).alias("left"), *lines.columns)
    # From the first shared shingle on, the shorter rest must still hold enough shared ones.
    enough = F.least("x.left", "y.left") >= (F.col("x.size") + F.col("y.size")) * (threshold / (1 + threshold)) - 1e-6
    return _pairs(write_table(keys, "rare-shingles"), "shingle", enough & _may_be_near(threshold))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, bands: int = 16) -> DataFrame:
    """``doc_id, removed``: the numbers (from 0) of the lines in each document that repeat an earlier one.

    Lines are near copies if ``threshold`` of their five-character shingles agree,
    directly or through other lines.  The first line of such a group stays: the one
    with the smallest document id, then the smallest line number.  Candidates share
    one of ``bands`` groups of MinHash values, which finds about 98 % of the pairs near the threshold;
    more bands find more of them.  All lines of a group are compared unless others
    connect them already; sketches of their shingles tell which pairs can be near.

    Equal lines are folded into one before anything else, so a line that a third of
    all documents share is compared once.  Lines of white space never count as
    repeats.  Repeated rows of a document share one answer; rows without an id are left alone.
    """
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    lines = _lines(docs).select(F.struct("doc_id", "pos").alias("node"), F.xxhash64("line").alias("k1"), F.hash("line", F.length("line")).alias("k2"))
    lines = write_table(lines, "line-places")
    firsts = write_table(lines.groupBy("k1", "k2").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")), "lines")
    met = _met(docs, bands)
    texts = _texts(docs, met, firsts)
    pairs = _candidates(met, firsts)
    near = connected_components(_near_lines(texts, pairs, threshold))
    members = _unsettled(met, firsts, near)
    members = write_table(members.join(_sketches(texts, members.select("node").distinct()), "node"), "sketched-lines")
    few, many = members.where(F.col("n") <= LISTED), members.where(F.col("n") > LISTED).drop("family", "n").distinct()
    may = _pairs(few, "family", _may_be_near(threshold)).unionByName(_by_rare_shingles(texts, many, threshold))
    more = _near_lines(texts, write_table(may.distinct(), "more-pairs"), threshold)
    near = connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    moved = near.where("node != component").select(F.col("node").alias("first"), F.lit(True).alias("moved"))
    marked = firsts.join(moved, "first", "left").where("n > 1 OR moved")
    gone = (
        lines.join(marked, ["k1", "k2"])
        .where("moved OR node != first")
        .groupBy("node.doc_id")
        .agg(F.collect_set("node.pos").alias("removed"))
    )
    return gone


def _freed(docs: DataFrame, threshold: float, bands: int) -> DataFrame:
    """``doc, n``: each row of ``docs`` with its text freed of repeated lines, and how many it lost."""
    gone = write_table(repeated_lines(docs, threshold, bands), "repeated-lines")
    joined = docs.alias("d").join(gone.alias("g"), F.col("d.doc_id") == F.col("g.doc_id"), "left")
    lines = F.split("d.text", "\n")

    def without(all_lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("g.removed"))
        return F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")

    text = F.when(F.col("g.removed").isNull(), F.col("d.text")).otherwise(bind(lines, without))
    kept = [(text if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in docs.columns]
    return joined.select(F.struct(*kept).alias("doc"), F.coalesce(F.size("g.removed"), F.lit(0)).alias("n"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, bands: int = 16) -> DataFrame:
    """``docs`` with its texts freed of repeated lines, and ``n_removed``, the lines taken out of each.

    All other columns stay as they are; ``n_removed`` replaces a column of that name.
    Null texts stay null.  See ``repeated_lines`` for what counts as a repeat.
    """
    others = [F.col(f"doc.`{c}`") for c in docs.columns if c != "n_removed"]
    return _freed(docs, threshold, bands).select(*others, F.col("n").alias("n_removed"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that lose their last word by that.

    ``n_chars`` is brought up to date if there is such a column; all others stay as they are.
    """
    freed = _freed(docs, 0.8, 16).where((F.col("n") == 0) | F.col("doc.text").rlike(HAS_WORD))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n") > 0, F.length("doc.text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return freed.select(*[value.alias(c) for c, value in columns.items()])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line dedup, and how many lines it lost."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")
