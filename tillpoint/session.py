"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tillpoint job relies on: UTC times, ANSI semantics, AQE with
# skew-join splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Return a session configured for tillpoint jobs.

    On a cluster, call without ``master`` and let spark-submit decide; the
    shared ``spark.checkpoint.dir`` must then be set by the cluster.
    """
    builder = SparkSession.builder.appName("tillpoint")
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, the
    way a test would set it up; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tillpoint needs a shared folder "
            "for checkpoints and the tables it writes")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillpoint-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared work folder (the session's checkpoint folder)."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "tillpoint", *parts])


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused path in the shared work folder for one run of a job."""
    return work_dir(spark, f"{kind}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from the files, also when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
