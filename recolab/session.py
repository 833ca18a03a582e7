"""Session helpers: a local session for users and a checkpoint folder lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "recolab", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Iterative jobs (k-core rounds, training epochs) cut their lineage with
    reliable checkpoints.  The folder comes from ``spark.checkpoint.dir``; a
    session without it is a configuration error, since a machine-local
    fallback would break as soon as executors live on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the frozen copy.

    Writing the checkpoint re-runs only the last stage of the plan: the
    shuffle output the materialising job produced is reused.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write, inside the shared checkpoint folder.

    The configured folder is used (not the per-application subfolder Spark
    creates), so cached tables are found again by later runs.
    """
    current = checkpoint_dir(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None) or current.rstrip("/").rsplit("/", 1)[0]
    return configured.rstrip("/") + "/recolab-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder for one run of a job (nothing is ever overwritten)."""
    import uuid

    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
