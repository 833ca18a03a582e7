"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolab.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators work on; a null text counts as the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared checkpoint folder and read it back.

    A lost executor then costs a re-read instead of a re-run of everything before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it for each element."""
    return F.transform(F.array(value), use)[0]
