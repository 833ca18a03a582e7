"""Profiling aggregates: summaries, quantiles, histograms, outliers, correlations, group percentiles.

Quantiles are exact (linear interpolation at p·(n−1)) unless a
function says otherwise; every summary is one aggregation with partial
(map-side) aggregation, so a skewed group never holds its rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolab.operators.indexing import global_running_sum
from recolab.session import freeze


def describe(df: DataFrame, value: Column, group_cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std (null if n < 2), min, q25, q50, q75, max of non-null ``value``."""
    x = value.cast("double")
    aggs = [
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"),
        F.min(x).alias("min"),
        F.percentile(x, 0.25).alias("q25"),
        F.percentile(x, 0.5).alias("q50"),
        F.percentile(x, 0.75).alias("q75"),
        F.max(x).alias("max"),
    ]
    base = df.where(value.isNotNull())
    return base.groupBy(*group_cols).agg(*aggs) if group_cols else base.agg(*aggs)


def quantiles_by_selection(values: DataFrame, ps: tuple[float, ...] = (0.5, 0.9, 0.99), bins: int = 1024) -> DataFrame:
    """``metric``, exact quantiles ``p50``, ``p90``, … and ``max`` of each metric in ``metric, v``; nulls are left out.

    Equal to ``percentile``, but no task holds all different values.  A quantile lies
    between two values whose places in the order are known.  Their range is cut into ``bins``,
    counts show the bin that holds each, and the next pass cuts only these bins, until one value is left.
    """
    counted = freeze(values.where(F.col("v").isNotNull()).groupBy("metric", F.col("v").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n")))
    sizes = counted.groupBy("metric").agg(F.sum("n"), F.min("v"), F.max("v")).collect()
    # What is known of the value at each wanted place: its range, and how many values stand before that.
    ranges = {(m, place): (lo, hi, 0) for m, n, lo, hi in sizes for p in ps for place in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    while wide := {key: r for key, r in ranges.items() if r[0] < r[1]}:
        spans = sorted({(m, lo, hi) for (m, _), (lo, hi, _) in wide.items()})
        cut = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("m"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for k, (m, lo, hi) in enumerate(spans)])
        inside = F.filter(cut, lambda s: (s["m"] == F.col("metric")) & F.col("v").between(s["lo"], s["hi"]))
        share = (F.col("v") - F.col("s.lo")) / (F.col("s.hi") - F.col("s.lo"))
        binned = counted.select("v", "n", F.explode(inside).alias("s")).groupBy("s.k", F.floor(share * bins).alias("bin"))
        found: dict[int, list] = {}
        for row in binned.agg(F.sum("n").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("k", "bin").collect():
            found.setdefault(row["k"], []).append(row)
        for (m, place), (lo, hi, before) in wide.items():
            for row in found[spans.index((m, lo, hi))]:
                if place < before + row["n"]:
                    ranges[m, place] = row["lo"], row["hi"], before
                    break
                before += row["n"]

    def at(m: str, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        return ranges[m, low][0] if low == high else (high - place) * ranges[m, low][0] + (place - low) * ranges[m, high][0]

    rows = [(m, *[at(m, p * (n - 1)) for p in ps], hi) for m, n, _, hi in sizes]
    names = [f"p{round(p * 100)}" for p in ps] + ["max"]
    return values.sparkSession.createDataFrame(rows, "metric string, " + ", ".join(f"{c} double" for c in names))


def histogram(df: DataFrame, value: Column, name: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin also holds the max; empty bins listed with 0.

    Bin b holds lo + b·w ≤ x < lo + (b+1)·w; the division's rounding is
    corrected against those edges.  min = max puts everything in bin 0.
    """
    x = value.cast("double")
    vals = df.where(value.isNotNull()).select(x.alias("x"))
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    schema = "variable string, bin int, lo_edge double, hi_edge double, count long"
    if lo is None:
        return spark.createDataFrame([], schema)
    if hi == lo:
        n = vals.count()
        rows = [(name, 0, lo, lo, n)] + [(name, b, lo, lo, 0) for b in range(1, bins)]
        return spark.createDataFrame(rows, schema)
    w = (hi - lo) / bins
    raw = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int")
    fixed = (
        F.when(F.col("x") < F.lit(lo) + raw * F.lit(w), raw - 1)
        .when(F.col("x") >= F.lit(lo) + (raw + 1) * F.lit(w), raw + 1)
        .otherwise(raw)
    )
    binned = vals.select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.lit(name).alias("variable"), "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lo_edge"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("hi_edge"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def iqr_outliers(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Quartiles, 1.5·IQR fences and the count and percent of values strictly outside."""
    x = value.cast("double")
    vals = df.where(value.isNotNull()).select(x.alias("x"))
    q1, q3, n = vals.agg(F.percentile("x", 0.25), F.percentile("x", 0.75), F.count(F.lit(1))).first()
    spark = df.sparkSession
    schema = "variable string, n long, q1 double, q3 double, iqr double, lower double, upper double, n_outliers long, pct double"
    if not n:
        return spark.createDataFrame([(name, 0, None, None, None, None, None, 0, None)], schema)
    iqr = q3 - q1
    lower, upper = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return vals.agg(
        F.lit(name).alias("variable"), F.count(F.lit(1)).alias("n"), F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"), F.lit(lower).alias("lower"), F.lit(upper).alias("upper"),
        F.count_if((F.col("x") < lower) | (F.col("x") > upper)).alias("n_outliers"),
    ).withColumn("pct", 100.0 * F.col("n_outliers") / F.col("n"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null when fewer than 2 rows or a side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), F.covar_pop(xs, ys) / (sx * sy))


def average_rank_in_group(df: DataFrame, group_col: str, value_col: str, out_col: str = "pct") -> DataFrame:
    """Add ``out_col`` = (average 1-based rank of the value within its group, ties averaged) / group size.

    Null values get null.  Rows are first reduced to (group, value, count);
    the running count over the global (group, value) order comes from range
    partitions plus offsets, so no group, however large, is sorted in one task.
    """
    vals = df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    run = global_running_sum(vals, [F.col(group_col).asc(), F.col(value_col).asc()], "_c", "_cum")
    starts = run.groupBy(group_col).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
    ranks = run.join(starts, group_col).select(
        group_col, value_col,
        (((F.col("_cum") - F.col("_c") - F.col("_start")) + (F.col("_c") + 1) / 2.0) / F.col("_n")).alias(out_col),
    )
    return df.join(ranks, [group_col, value_col], "left")
