"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents left by the stage before it, and the
folder with the other tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recolab.llm.byte_bpe import tokenized
from recolab.llm.decontamination import drop_contaminated
from recolab.llm.jaccard_join import keep_one_each
from recolab.llm.line_dedup import dedup_lines
from recolab.llm.quality_rules import drop_rejected
from recolab.llm.tables import read_table, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return drop_rejected(docs, read_table(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier one, also nearly, go from their texts."""
    return dedup_lines(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts become token ids, kept beside the text that they decode to."""
    return tokenized(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", jaccard_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("byte-level BPE", byte_bpe),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the folder's documents through all stages; each stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
