"""Court systems that keep one table per county.

Some deployments store each county's cases and charges in their own table
(``<county>_cases``, ``<county>_charges``), with the county only in the name.
These readers present such a family as the single relation the plans expect:
each member is read with the declared schema, given its ``county`` column and
unioned by name.  Spark plans every member as its own scan, so a filter on
``county`` prunes whole tables.

For a relational database the members are read with partitioned JDBC reads:
each county table is split on a numeric column into ``partitions`` ranges read
in parallel, rather than fetched whole through one connection.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearslate.sources.court import read_declared
from clearslate.sources.schemas import SCHEMAS


def _with_county(df: DataFrame, county: str, table: str) -> DataFrame:
    """The member's columns in declared order, with ``county`` set from the table name.

    A declared column missing from the member fails the read.
    """
    return df.select(*[
        F.lit(county).alias(name) if name == "county" else F.col(name).cast(SCHEMAS[table][name].dataType).alias(name)
        for name in SCHEMAS[table].fieldNames()
    ])


def scan_county_tables(spark: SparkSession, root: str, table: str, counties: Iterable[str],
                       name_pattern: str = "{county}_{table}.parquet") -> DataFrame:
    """Read ``table`` (a court table name) stored per county under ``root`` as one relation."""
    schema = SCHEMAS[table]
    file_schema = T.StructType([f for f in schema.fields if f.name != "county"])
    parts = [
        _with_county(
            read_declared(spark, f"{root.rstrip('/')}/{name_pattern.format(county=county, table=table)}", file_schema),
            county, table,
        )
        for county in counties
    ]
    return reduce(DataFrame.unionByName, parts)


def read_jdbc_county_tables(spark: SparkSession, url: str, table: str, counties: Iterable[str],
                            properties: Mapping[str, str], name_pattern: str = "{county}_{table}",
                            partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                            partitions: int = 1) -> DataFrame:
    """Read a per-county table family from a database as one relation with a county column.

    With ``partition_column`` and ``bounds`` each member is read by ``partitions``
    parallel range queries.  Credentials travel in ``properties``; nothing here
    stores them.  Columns are cast to the declared schema, so a type change in
    the database fails the read instead of changing results.
    """
    parts = []
    for county in counties:
        name = name_pattern.format(county=county, table=table)
        if partition_column and bounds:
            df = spark.read.jdbc(url, name, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                                 numPartitions=partitions, properties=dict(properties))
        else:
            df = spark.read.jdbc(url, name, properties=dict(properties))
        parts.append(_with_county(df, county, table))
    return reduce(DataFrame.unionByName, parts)


def bind_query(spark: SparkSession, query: str, views: Mapping[str, DataFrame], args: Mapping[str, object]) -> DataFrame:
    """Run a parameterised SQL query over DataFrames registered as temporary views.

    Parameters are bound by Spark (``:name`` markers), never spliced into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args))
