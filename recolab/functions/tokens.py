"""List columns of the catalogue: repair, and merge into clean content tokens."""

from __future__ import annotations

import ast
import html
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

LIST_COLUMNS = ["genres", "tags", "specs"]


def _clean_one(tokens) -> list[str]:
    out: list[str] = []
    seen: set[str] = set()
    if tokens is None:
        return out
    for t in tokens:
        if t is None:
            continue
        s = html.unescape(t).strip()
        if s and s not in seen:
            seen.add(s)
            out.append(s)
    return out


@pandas_udf(ArrayType(StringType()))
def clean_token_lists(lists: pd.Series) -> pd.Series:
    """HTML-unescape and trim each token, drop empties, keep first occurrences (Arrow batches)."""
    return lists.map(_clean_one)


def merged_tokens(*cols: str | Column) -> Column:
    """Concatenate list columns (null lists count as empty) and clean the tokens."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.array().cast("array<string>")) for c in cols]
    return clean_token_lists(F.concat(*parts))


def _parse_list_text(text) -> list[str]:
    if text is None:
        return []
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        if isinstance(value, (list, tuple)):
            return [v for v in value if isinstance(v, str)]
        return []
    return []


@pandas_udf(ArrayType(StringType()))
def parse_list_texts(texts: pd.Series) -> pd.Series:
    """A text spelling a JSON or Python list -> that list of strings; anything else -> []."""
    return texts.map(_parse_list_text)


def clean_list_columns(df: DataFrame, cols: list[str] = LIST_COLUMNS) -> DataFrame:
    """Make each column a proper list: lists stay exactly as they are, null -> [].

    Text columns are parsed as list literals; the JSON fast path runs in the
    JVM and only texts it rejects go to the Python literal parser.
    """
    out = df
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, ArrayType):
            out = out.withColumn(c, F.coalesce(F.col(c), F.array().cast(dtype)))
        else:
            fast = F.from_json(F.col(c), "array<string>")
            as_json_list = F.col(c).rlike(r'^\s*\[\s*("([^"\\]|\\.)*"\s*(,\s*"([^"\\]|\\.)*"\s*)*)?\]\s*$')
            out = out.withColumn(
                c, F.when(F.col(c).isNull(), F.array().cast("array<string>")).when(as_json_list, fast).otherwise(parse_list_texts(F.col(c)))
            )
    return out
