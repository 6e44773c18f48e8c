"""Session helpers: a local session for trying things out, and job folders.

Library operators never create a session; jobs receive one.  Jobs that write
tables put them under the shared folder named by ``spark.checkpoint.dir``, so
that every executor of a cluster can read them back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC calendar, adaptive re-planning with skew
# handling, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A local session with the recommended settings and a checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillsight")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.driver.memory"] = "8g"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="tillsight-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tillsight/{name}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; report buckets are UTC calendar units."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def store_for_reuse(df, name: str, compression: str | None = None):
    """Write ``df`` as Parquet in a new job folder and return the stored table.

    Several reports over one derived table then read the stored columns they
    need instead of each recomputing the derivation, and the stored table
    survives the loss of the executors that computed it.  ``compression`` names
    a Parquet codec other than the session's, such as ``zstd`` for long texts.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
