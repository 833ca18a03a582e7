"""A Parquet copy of a derived table, reused until any source file is newer.

Each build goes to a fresh folder named for the newest source modification
time under a folder named for the table and its source paths; a finished build is recognised by Spark's ``_SUCCESS`` marker.  Nothing
is deleted or overwritten, so an interrupted build is simply redone next time
and a finished one is reused after a restart.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest_modification(spark: SparkSession, paths: list[str]) -> int:
    """Largest modification time (ms) over the files under ``paths``."""
    newest = 0
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            raise FileNotFoundError(path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            newest = max(newest, it.next().getModificationTime())
    return newest


def _finished_build(spark: SparkSession, root: str, prefix: str) -> str | None:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return status.getPath().toString()
    return None


def parquet_cache(
    spark: SparkSession,
    name: str,
    sources: list[str],
    build: Callable[[], DataFrame],
    cache_root: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """The table ``build()`` makes from ``sources``, from its Parquet copy when that is current.

    ``columns`` projects the result (pruned at the Parquet scan).
    """
    stamp = newest_modification(spark, sources)
    # The folder names the sources too, so equal names over different inputs never share a copy.
    origin = hashlib.sha1("\n".join(sorted(sources)).encode("utf-8")).hexdigest()[:16]
    root = f"{cache_root.rstrip('/')}/{name}-{origin}"
    prefix = f"v{stamp}-"
    found = _finished_build(spark, root, prefix)
    if found is None:
        found = f"{root}/{prefix}{uuid.uuid4().hex[:12]}"
        build().write.mode("errorifexists").parquet(found)
    table = spark.read.parquet(found)
    return table.select(*columns) if columns else table
