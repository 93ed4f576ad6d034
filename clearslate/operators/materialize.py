"""Materialising an intermediate frame that several branches of a plan reuse.

Catalyst prunes columns per branch, so a frame consumed by several branches is
recomputed in each (its exchanges differ and cannot be reused).  For frames
built from the largest table it is cheaper to compute them once and read them
back.  The frame is written as a Parquet table under the shared folder named by
``spark.checkpoint.dir``: it is computed exactly once (a reliable RDD checkpoint
would compute it twice unless cached), it survives the loss of an executor, it
cuts the lineage, and reading it back keeps column pruning and filter pushdown.

Stored frames belong to the application that wrote them: the file system removes
each one when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clearslate.session import checkpoint_root


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path for a new intermediate table, removed when the application ends."""
    path = f"{checkpoint_root(spark)}/clearslate-tables/{name}-{uuid.uuid4().hex}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return f"{path}/data"


def materialize(df: DataFrame, name: str = "frame") -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return the stored copy.

    Fails if the session names no checkpoint folder: without one, callers that
    loop would build ever longer plans.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
