"""Streaming sources.

Court tables arrive as Parquet files.  ``read_stream`` opens a folder of such
files (or a single file) as a stream with the table's declared schema.  If the files that
are there when it starts lack a column, it fails; Spark would read nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clearslate.sources import fact_store
from clearslate.sources.court import read_declared


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = fact_store.file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    fs, folder = fact_store.file_system(spark, path)
    if _is_file(spark, path) or (fs.exists(folder) and any(status.getPath().getName().endswith(".parquet") for status in fs.listStatus(folder))):
        read_declared(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))
