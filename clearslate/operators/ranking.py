"""Places and running totals over a whole table, without one task that sees every row.

A window over all rows would send them to a single task.  Instead the rows are sorted by range,
each range is counted and summed by itself, and starts from the sums of the ranges before it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize

#: Bits of ``monotonically_increasing_id`` that number the rows of one partition.
ROW_BITS = 33


def with_running_total(df: DataFrame, order: Sequence[str], amount: str) -> DataFrame:
    """``df`` with ``place`` (1 for the first row by ``order``) and ``running_total`` of ``amount`` up to each row.

    ``order`` has to tell all rows apart for the result to be the same in every run.
    """
    ordered = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    ordered = materialize(ordered.withColumn("_range", F.shiftright("_row", ROW_BITS)), "ordered")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("decimal(38,2)")
    # One row for each partition of the sort, however many rows these hold.
    ranges = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).cast("decimal(38,2)").alias("sum")).select(
        "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_places"),
        F.coalesce(F.sum("sum").over(before).cast("decimal(38,2)"), nothing).alias("_total"))
    own = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_total") + F.coalesce(F.sum(amount).over(own).cast("decimal(38,2)"), nothing)
    return ordered.join(F.broadcast(ranges), "_range").select(
        *df.columns, (F.col("_places") + F.row_number().over(Window.partitionBy("_range").orderBy("_row"))).cast("long").alias("place"),
        total.cast("decimal(38,2)").alias("running_total"))
