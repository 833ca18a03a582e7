"""Text lines holding JSON objects, with a recovery path for Python-literal records.

The fast path is ``from_json`` in the JVM with single quotes disallowed and a
corrupt-record column.  Only the lines it rejects cross into a Python worker,
where the standard-library literal parser re-encodes them as JSON for a second
``from_json`` with the same schema.  Review text and other values are never
patched with regular expressions.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructType

JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


def _literal_to_json(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    except (TypeError, ValueError):
        return None


@pandas_udf(StringType())
def literal_records_as_json(lines: pd.Series) -> pd.Series:
    """A Python literal dict -> its JSON text (key order kept); anything else -> null."""
    return lines.map(_literal_to_json)


def _with_corrupt(schema: StructType | str) -> str:
    text = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1]
    return f"{text}, _corrupt string" if not isinstance(schema, str) else f"{schema}, _corrupt string"


def non_blank(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines holding something other than white space."""
    return lines.where(F.col(line_col).isNotNull() & (F.regexp_replace(F.col(line_col), r"\s", "") != ""))


def _parse(col: F.Column, schema: str) -> tuple[F.Column, F.Column]:
    parsed = F.from_json(col, _with_corrupt(schema), JSON_OPTIONS)
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    # ``from_json`` stops after the first value; as a list with one more element, a line with text after it shows.
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]"))) == 2
    ok = parsed.isNotNull() & parsed["_corrupt"].isNull() & F.coalesce(looks_like_object & alone, F.lit(False))
    return parsed, ok


def decode_json_lines(lines: DataFrame, schema: str, line_col: str = "line") -> DataFrame:
    """Non-blank lines with ``ok`` (a valid JSON object) and the decoded ``record`` (null for rejects).

    ``schema`` is a DDL field list; a field declared ``string`` holding a list
    or object receives its compact JSON text with the keys in source order.
    """
    parsed, ok = _parse(F.col(line_col), schema)
    return non_blank(lines, line_col).select("*", ok.alias("ok"), F.when(ok, parsed).alias("record"))


def decode_with_literals(lines: DataFrame, schema: str, line_col: str = "line") -> DataFrame:
    """As :func:`decode_json_lines`, recovering Python-literal lines; ``how`` is 'json', 'literal' or 'reject'."""
    first = decode_json_lines(lines, schema, line_col)
    good = first.where("ok").withColumn("how", F.lit("json"))
    retry = first.where(~F.col("ok")).drop("ok", "record").withColumn("_as_json", literal_records_as_json(F.col(line_col)))
    parsed, ok = _parse(F.col("_as_json"), schema)
    retried = retry.select(
        "*", F.when(ok, F.lit("literal")).otherwise(F.lit("reject")).alias("how"), F.when(ok, parsed).alias("record"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    ).drop("_as_json")
    return good.unionByName(retried)


def read_open_records(spark, path: str, id_col: str = "id", columns: list[str] | None = None) -> DataFrame:
    """JSON-lines records with every field kept and the schema inferred.

    Inference widens a field holding mixed scalars to text; the id is forced
    to text.  ``columns`` fixes the output order; a column absent from every
    record comes back as null text.
    """
    df = spark.read.option("allowSingleQuotes", "false").option("mode", "PERMISSIVE").json(path)
    if id_col in df.columns:
        df = df.withColumn(id_col, F.col(id_col).cast("string"))
    if not columns:
        return df
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])
