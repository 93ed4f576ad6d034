"""Several tables that change together.

A set folder holds numbered writes.  Each has a folder for every table and, written last, an
empty ``_COMPLETE`` file.  Readers take the newest write that has it, so they see all tables
as one run left them, or as they were before.  A run that fails leaves a write that
nobody reads; the next one takes a higher number.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from clearslate.sources.court import read_declared
from clearslate.sources.fact_store import exists, file_system
from clearslate.sources.schemas import SCHEMAS

WRITE, COMPLETE = "write-", "_COMPLETE"

#: Tables written at the same time, so that one fills the cores that another's last tasks leave free.
AT_ONCE = 4


def _numbers(spark: SparkSession, target: str) -> list[int]:
    fs, path = file_system(spark, target)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name.removeprefix(WRITE)) for name in names if name.startswith(WRITE))


def _folder(target: str, number: int) -> str:
    return f"{target.rstrip('/')}/{WRITE}{number:06d}"


def current_folder(spark: SparkSession, target: str) -> str | None:
    """The newest complete write, a snapshot folder, or None if there is none."""
    complete = [number for number in _numbers(spark, target) if exists(spark, f"{_folder(target, number)}/{COMPLETE}")]
    return _folder(target, complete[-1]) if complete else None


def write_set(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write all tables as ``<name>.parquet`` below a new folder, make them current together, and return the folder."""
    folder = _folder(target, max(_numbers(spark, target), default=0) + 1)
    write = lambda name: tables[name].write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{folder}/{name}.parquet")
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, tables))
    fs, marker = file_system(spark, f"{folder}/{COMPLETE}")
    fs.create(marker).close()
    return folder


def read_from_set(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A court table as a write has it."""
    return read_declared(spark, f"{folder}/{name}.parquet", SCHEMAS[name])
