"""Spark session settings the plans are designed for.

Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
partitions and splits skewed join partitions (a person or docket holding a
large share of the rows).  On a cluster these settings belong in the job's
submit configuration; ``build_session`` applies them for local runs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "clearslate",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, which all executors share.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A cluster
    must name one.  On a local master, where driver and executors are one process, a new
    temporary folder serves if none is named.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="clearslate-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for intermediate tables")
    return root.rstrip("/")
