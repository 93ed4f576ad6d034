"""Reading the court tables.

The scraper leaves one table per kind (cases, charges, the earlier snapshot of
cases, the not-found log and the keys of stored fact rows), each carrying a
``county`` column.  Tables are read with their declared schemas; a read that
fails fails the whole job (corrupt or missing files are never skipped).

``Court`` bundles the tables of one snapshot folder with the rule ``Policy``
and memoises the derived frames (docket table, fact tables) so that several
reports built from one ``Court`` share one lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearslate.policy import DEFAULT_POLICY, Policy
from clearslate.sources.fact_store import exists
from clearslate.sources.schemas import REQUIRED, SCHEMAS

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a snapshot folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """Read Parquet files that must hold every column of ``schema``, with its type.

    Spark alone would give nulls for a column that the files lack.  A partitioned table that was
    written without rows has no files, and is empty.
    """
    reader = spark.read.option("ignoreCorruptFiles", "false").option("ignoreMissingFiles", "false")
    reader = reader.option("basePath", base) if base else reader
    try:
        found = {field.name: field.dataType for field in reader.parquet(path).schema}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not exists(spark, f"{path}/_SUCCESS"):
            raise
        return spark.createDataFrame([], schema)
    wrong = [f"{field.name} is {found[field.name].simpleString() if field.name in found else 'missing'}, not "
             f"{field.dataType.simpleString()}" for field in schema if found.get(field.name) != field.dataType]
    if wrong:
        raise ValueError(f"{path} does not fit its declared schema: {'; '.join(wrong)}")
    return reader.schema(schema).parquet(path)


def require_not_null(df: DataFrame, columns: tuple[str, ...], table: str) -> DataFrame:
    """Fail the job on the first row with a null in one of ``columns``.

    The check runs inside the scan's projection (``raise_error``), so it costs
    one comparison per value and needs no extra pass over the data.
    """
    checked: list[Column] = []
    for name in df.columns:
        col = F.col(name)
        if name in columns:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"{table}.{name} is null"))).otherwise(col)
        checked.append(col.alias(name))
    return df.select(*checked)


def read_table(spark: SparkSession, path: str, name: str, validate: bool = False) -> DataFrame:
    """Read table ``name`` stored at ``path`` with its declared schema.

    With ``validate`` a null in a never-null column fails the job.  Validation
    wraps the columns in checks, which hides them from filter pushdown, so the
    load jobs validate and the reports do not.
    """
    df = read_declared(spark, path, SCHEMAS[name])
    if validate:
        df = require_not_null(df, REQUIRED[name], name)
    return df


def read_store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read table ``name`` from a county-partitioned store written by ``court_table_load``."""
    path = table_path(store, name)
    return read_declared(spark, path, SCHEMAS[name], base=path)


@dataclass(eq=False)
class Court:
    """The court tables of one snapshot folder plus the rules to judge them by."""

    spark: SparkSession
    root: str
    policy: Policy = DEFAULT_POLICY
    validate: bool = False
    counties: tuple[str, ...] | None = None
    _tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _derived: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
             validate: bool = False, counties: tuple[str, ...] | None = None) -> "Court":
        """The tables under ``root``; with ``counties``, only those counties' rows."""
        return cls(spark=spark, root=root, policy=policy, validate=validate,
                   counties=tuple(counties) if counties is not None else None)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame],
                    policy: Policy = DEFAULT_POLICY) -> "Court":
        """A court over DataFrames already in hand (streams' micro-batches, tests)."""
        court = cls(spark=spark, root="", policy=policy)
        court._tables.update(frames)
        return court

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = read_table(self.spark, table_path(self.root, name), name)
            if self.counties is not None:
                df = df.where(F.col("county").isin(*self.counties))
            if self.validate:
                df = require_not_null(df, REQUIRED[name], name)
            self._tables[name] = df
        return self._tables[name]

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived frame once per ``Court`` and hand out the same plan afterwards."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def provide(self, key: str, df: DataFrame) -> None:
        """Use ``df`` (for instance a stored fact table) as the derived frame ``key``."""
        self._derived[key] = df

    @property
    def cases(self) -> DataFrame:
        return self.table("court_cases")

    @property
    def charges(self) -> DataFrame:
        return self.table("court_charges")

    @property
    def previous_cases(self) -> DataFrame:
        return self.table("previous_cases")

    @property
    def not_found(self) -> DataFrame:
        return self.table("not_found")

    @property
    def stored_keys(self) -> DataFrame:
        return self.table("stored_fact_keys")
