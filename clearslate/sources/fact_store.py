"""Fact tables stored as numbered writes that become visible when they are complete.

A table folder holds ``snapshot-N``, the whole table, and ``county-N-<county>``, one
county rebuilt after it.  Readers take the newest complete snapshot and, for each county
rebuilt since, its newest complete write instead.  A write that fails leaves a folder
without a ``_SUCCESS`` file: readers pass over it, and the next write takes a higher
number.  Nothing that a reader may hold is changed or removed.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT, COUNTY = "snapshot-", "county-"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def _writes(spark: SparkSession, target: str) -> list[tuple[int, str, bool]]:
    """Number, folder name and completeness of every write to a table, the oldest first."""
    fs, hpath = file_system(spark, target)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    found = [(int(name.split("-")[1]), name, exists(spark, f"{target.rstrip('/')}/{name}/_SUCCESS"))
             for name in names if name.startswith((SNAPSHOT, COUNTY))]
    return sorted(found)


def complete_snapshots(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the whole-table writes that have committed."""
    return [number for number, name, complete in _writes(spark, target) if complete and name.startswith(SNAPSHOT)]


def snapshot_path(target: str, number: int) -> str:
    return f"{target.rstrip('/')}/{SNAPSHOT}{number:06d}"


def _next_number(spark: SparkSession, target: str) -> int:
    """After every write, finished or not."""
    return max((number for number, _, _ in _writes(spark, target)), default=0) + 1


def _rebuilt_counties(spark: SparkSession, target: str, since: int) -> dict[str, str]:
    """The newest complete write of each county rebuilt after snapshot ``since``."""
    return {unquote(name.split("-", 2)[2]): f"{target.rstrip('/')}/{name}"
            for number, name, complete in _writes(spark, target) if complete and number > since and name.startswith(COUNTY)}


def read_current(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """The table as its newest complete writes have it, or None when it has none yet."""
    snapshots = complete_snapshots(spark, target)
    if not snapshots:
        return None
    path = snapshot_path(target, snapshots[-1])
    reader = spark.read if schema is None else spark.read.schema(schema)
    table = reader.option("basePath", path).parquet(path)
    rebuilt = _rebuilt_counties(spark, target, snapshots[-1])
    if not rebuilt:
        return table
    parts = [spark.read.schema(table.schema).parquet(folder) for folder in rebuilt.values()]
    return reduce(DataFrame.unionByName, parts, table.where(~F.col("county").isin(*rebuilt)))


def write_snapshot(df: DataFrame, target: str) -> str:
    """Write ``df`` as the next snapshot of the whole table and return its path."""
    path = snapshot_path(target, _next_number(df.sparkSession, target))
    df.write.mode("errorifexists").partitionBy("county").parquet(path)
    return path


def append_rows(df: DataFrame, target: str) -> None:
    """Add ``df`` to the table.

    Rows go to the newest snapshot; if counties have been rebuilt since, a new snapshot
    with everything is written.
    """
    spark = df.sparkSession
    snapshots = complete_snapshots(spark, target)
    if not snapshots:
        write_snapshot(df, target)
    elif _rebuilt_counties(spark, target, snapshots[-1]):
        write_snapshot(read_current(spark, target).unionByName(df), target)
    else:
        df.write.mode("append").partitionBy("county").parquet(snapshot_path(target, snapshots[-1]))


def replace_county(rows: DataFrame, target: str, county: str) -> DataFrame:
    """Make ``rows`` (of ``county`` only, maybe none) that county's part of the table; return them as stored."""
    spark = rows.sparkSession
    if not complete_snapshots(spark, target):  # an unpartitioned write keeps the columns of no rows
        rows.where("false").write.parquet(snapshot_path(target, _next_number(spark, target)))
    path = f"{target.rstrip('/')}/{COUNTY}{_next_number(spark, target):06d}-{quote(county, safe='')}"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` once to a private staging folder under ``target`` and read it back.

    The staged copy is what a job appends and what it returns, so the returned
    rows do not change once the append has made them part of the table.
    """
    path = f"{target.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
