"""Headerless '::'-separated Latin-1 text in the ratings, users and films layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INT = r"^-?[0-9]+$"
_NUM = r"^-?[0-9]+(\.[0-9]+)?$"

# Field names and types of each layout, in file order.
LAYOUTS = {
    "ratings": [("user_id", "long", _INT), ("item_id", "long", _INT), ("rating", "double", _NUM), ("rated_at", "long", _INT)],
    "users": [("user_id", "long", _INT), ("gender", "string", None), ("age_code", "int", _INT), ("occupation_code", "int", _INT), ("zip_code", "string", None)],
    "items": [("item_id", "long", _INT), ("title", "string", None), ("genres", "string", None)],
}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    # One string column per line: a separator that never occurs, no quoting, Latin-1 decoding.
    return (
        spark.read.option("sep", "\u0000").option("quote", "\u0000").option("escape", "\u0000")
        .option("encoding", "ISO-8859-1").option("header", "false").schema("line string").csv(path)
    )


def read_delimited(spark: SparkSession, path: str, layout: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: typed rows of lines with the right field count and numeric fields, and the rest.

    Splitting is a map-side projection (no shuffle); rejects keep the raw line
    and a reason.
    """
    fields = LAYOUTS[layout]
    lines = _lines(spark, path).where(F.col("line").isNotNull() & (F.regexp_replace("line", r"\s", "") != ""))
    parts = F.split(F.col("line"), "::", -1)
    checks = [F.size(parts) == len(fields)]
    for k, (_, _, rx) in enumerate(fields):
        if rx:
            checks.append(F.coalesce(F.try_element_at(parts, F.lit(k + 1)).rlike(rx), F.lit(False)))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    tagged = lines.withColumn("_ok", F.when(checks[0], ok).otherwise(F.lit(False)))
    good = tagged.where("_ok").select(*[F.try_element_at(parts, F.lit(k + 1)).cast(t).alias(n) for k, (n, t, _) in enumerate(fields)])
    bad = tagged.where(~F.col("_ok")).select(
        "line", F.when(F.size(parts) != len(fields), F.lit("field count")).otherwise(F.lit("not a number")).alias("reason")
    )
    return good, bad


def write_delimited(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` as '::'-joined Latin-1 text lines."""
    line = F.concat_ws("::", *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("line")).write.mode("errorifexists").option("encoding", "ISO-8859-1").option("quote", "\u0000").option(
        "escape", "\u0000"
    ).csv(path)
