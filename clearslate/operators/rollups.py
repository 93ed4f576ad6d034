"""Report builders over flagged fact rows.

Most relief reports are one of a few shapes:

* **count**: flagged rows per county;
* **levels**: flagged charges, fully and partly flagged cases and wholly
  flagged records per county;
* **buckets**: the levels measures by amount owed, cumulative over limits;
* **routes**: one count column per route.

Each builder makes a single pass over the fact rows: rows are first reduced to
one row per docket (a docket belongs to one person), and the person rollup runs
over those docket rows.  Both reductions are map-side combinable, so a person or
docket holding a large share of the rows never lands whole in one task.  Zero
rows are produced by a union with zero-valued rows followed by a sum, never by
cross joins.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearslate.functions.classify import flag

LEVEL_COLUMNS = ("charges_eligible", "cases_fully_eligible", "cases_partially_eligible", "records_fully_eligible")


def count_by_county(df: DataFrame, flagged: Column, name: str = "charges") -> DataFrame:
    """Flagged rows per county; a county without one has no row."""
    return df.where(flagged).groupBy("county").agg(F.count(F.lit(1)).alias(name))


def route_counts(df: DataFrame, routes: Mapping[str, Column]) -> DataFrame:
    """One row per county present, one count column per route (0 when none)."""
    return df.groupBy("county").agg(*[F.count_if(cond).alias(name) for name, cond in routes.items()])


def placement_order() -> Column:
    """Order that picks a person's representative row: lowest (filing_date, county,
    docket_number), null dates last."""
    return F.struct(
        F.col("filing_date").isNull().alias("no_date"),
        F.col("filing_date"),
        F.col("county"),
        F.col("docket_number"),
    )


def docket_rollup(df: DataFrame, flagged: Column, amount: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per docket (and ``by`` keys): flagged rows, all rows, person key, filing date and balance.

    A docket belongs to one person, so the lower-cased person id is a grouping
    key rather than an aggregate: a string aggregation buffer would turn this
    charge-grain aggregate into a sort-based one.
    """
    extra = [F.max(amount).alias("amount")] if amount else []
    return (
        df.select(*by, "county", "docket_number", F.lower(F.col("person_id")).alias("person_key"), "filing_date",
                  *([amount] if amount else []), flag(flagged).alias("flagged_row"))
        .groupBy(*by, "county", "docket_number", "person_key")
        .agg(
            F.sum("flagged_row").alias("flagged"),
            F.count(F.lit(1)).alias("rows"),
            F.max("filing_date").alias("filing_date"),
            *extra,
        )
    )


def person_rollup(per_docket: DataFrame, with_amount: bool = False) -> DataFrame:
    """Per person across counties: whether every row is flagged, and where the person is placed."""
    order = placement_order()
    extra = [F.min_by("amount", order).alias("amount")] if with_amount else []
    return per_docket.groupBy("person_key").agg(
        F.bool_and(F.col("flagged") == F.col("rows")).alias("all_flagged"),
        F.min_by("county", order).alias("county"),
        *extra,
    )


def _zero_filled_sum(parts: Sequence[DataFrame], key: str, columns: Sequence[str]) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(key).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def _docket_and_person_rows(per_docket: DataFrame, docket_key: str, amount: bool,
                            by: Sequence[str] = ()) -> DataFrame:
    """Aggregate docket rows under two roles in one pass: role 0 keyed by ``docket_key``,
    role 1 keyed by person.  Forking the plan into a docket branch and a person
    branch would make Spark compute the fact rows twice; this keeps one chain."""
    role = F.explode(F.array(F.lit(0), F.lit(1))).alias("role")
    rows = per_docket.select(role, "*").withColumn(
        "key", F.when(F.col("role") == 0, F.col(docket_key)).otherwise(F.col("person_key"))
    )
    order = placement_order()
    extra = [F.max("amount").alias("amount"), F.min_by("amount", order).alias("placed_amount")] if amount else []
    return rows.groupBy("role", *by, "key").agg(
        F.sum("flagged").cast("long").alias("flagged"),
        F.sum("rows").cast("long").alias("rows"),
        F.count_if(F.col("flagged") == F.col("rows")).alias("full"),
        F.count_if((F.col("flagged") > 0) & (F.col("flagged") < F.col("rows"))).alias("partial"),
        F.bool_and(F.col("flagged") == F.col("rows")).alias("all_flagged"),
        F.min_by("county", order).alias("placed_county"),
        *extra,
    )


def levels(df: DataFrame, flagged: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per county present: charges_eligible, cases_fully_eligible,
    cases_partially_eligible, records_fully_eligible (zeros kept).

    Persons are lower-cased person ids across counties, counted under the county
    of their representative row.  One linear plan: fact rows -> docket rows ->
    (county | person) rows -> county rows.  ``by`` keys (a what-if parameter)
    split every level, persons included.
    """
    per_key = _docket_and_person_rows(docket_rollup(df, flagged, by=by), "county", amount=False, by=by)
    is_docket = F.col("role") == 0
    zero = F.lit(0).cast("long")
    return (
        per_key.select(
            *by,
            F.when(is_docket, F.col("key")).otherwise(F.col("placed_county")).alias("county"),
            F.when(is_docket, F.col("flagged")).otherwise(zero).alias("charges_eligible"),
            F.when(is_docket, F.col("full")).otherwise(zero).alias("cases_fully_eligible"),
            F.when(is_docket, F.col("partial")).otherwise(zero).alias("cases_partially_eligible"),
            F.when(~is_docket & F.col("all_flagged"), F.lit(1)).otherwise(zero).alias("records_fully_eligible"),
        )
        .groupBy(*by, "county")
        .agg(*[F.sum(c).cast("long").alias(c) for c in LEVEL_COLUMNS])
    )


def levels_by_flag(df: DataFrame, flags: Mapping[str, Column], label: str) -> DataFrame:
    """``levels`` for every one of ``flags``, whose names stand in the column ``label``.

    All flags are summed side by side per docket and per person, so the rows are
    grouped once however many flags there are; only the sums are dealt out per flag.
    """
    sums = {name: f"flagged_{i}" for i, name in enumerate(flags)}
    per_docket = (
        df.select("county", "docket_number", F.lower(F.col("person_id")).alias("person_key"), "filing_date",
                  *[flag(flags[name]).alias(column) for name, column in sums.items()])
        .groupBy("county", "docket_number", "person_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("filing_date").alias("filing_date"), *[F.sum(c).alias(c) for c in sums.values()])
    )
    role = F.explode(F.array(F.lit(0), F.lit(1))).alias("role")
    rows = per_docket.select(role, "*").withColumn("key", F.when(F.col("role") == 0, F.col("county")).otherwise(F.col("person_key")))
    full = {c: F.col(c) == F.col("rows") for c in sums.values()}
    per_key = rows.groupBy("role", "key").agg(
        F.min_by("county", placement_order()).alias("placed_county"),
        *[F.sum(c).alias(f"{c}_charges") for c in sums.values()],
        *[F.count_if(full[c]).alias(f"{c}_full") for c in sums.values()],
        *[F.count_if((F.col(c) > 0) & ~full[c]).alias(f"{c}_partial") for c in sums.values()],
        *[F.bool_and(full[c]).alias(f"{c}_all") for c in sums.values()],
    )
    is_docket, zero = F.col("role") == 0, F.lit(0).cast("long")
    of_dockets = lambda column: F.when(is_docket, F.col(column)).otherwise(zero)
    per_flag = F.inline(F.array(*[
        F.struct(
            F.lit(name).alias(label),
            of_dockets(f"{c}_charges").alias("charges_eligible"),
            of_dockets(f"{c}_full").alias("cases_fully_eligible"),
            of_dockets(f"{c}_partial").alias("cases_partially_eligible"),
            F.when(~is_docket & F.col(f"{c}_all"), F.lit(1).cast("long")).otherwise(zero).alias("records_fully_eligible"),
        )
        for name, c in sums.items()
    ]))
    return (
        per_key.select(F.when(is_docket, F.col("key")).otherwise(F.col("placed_county")).alias("county"), per_flag)
        .groupBy(label, "county")
        .agg(*[F.sum(c).cast("long").alias(c) for c in LEVEL_COLUMNS])
    )


def case_breakdown(df: DataFrame, flagged: Column) -> DataFrame:
    """Per county: dockets fully, partly and not at all flagged, and flagged rows."""
    per_docket = docket_rollup(df, flagged)
    return per_docket.groupBy("county").agg(
        F.count_if(F.col("flagged") == F.col("rows")).alias("full"),
        F.count_if((F.col("flagged") > 0) & (F.col("flagged") < F.col("rows"))).alias("partial"),
        F.count_if(F.col("flagged") == 0).alias("ineligible"),
        F.sum("flagged").cast("long").alias("charges"),
    )


def record_breakdown(df: DataFrame, flagged: Column) -> DataFrame:
    """Per county of placement: persons with all rows flagged, the others, and the total."""
    persons = person_rollup(docket_rollup(df, flagged))
    return persons.groupBy("county").agg(
        F.count_if(F.col("all_flagged")).alias("eligible"),
        F.count_if(~F.col("all_flagged")).alias("ineligible"),
        F.count(F.lit(1)).alias("total"),
    )


def _bucket_index(amount: Column, limits: Sequence[int]) -> Column:
    expr = None
    for i, limit in enumerate(limits):
        cond = amount <= F.lit(limit)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(limits)))


def _covered_buckets(amount: Column, limits: Sequence[int]) -> Column:
    """Indices of every bucket whose limit is at least ``amount`` (the last is "All")."""
    return F.explode(F.sequence(_bucket_index(amount, limits), F.lit(len(limits))))


def debt_buckets(df: DataFrame, flagged: Column, amount: str, limits: Sequence[int],
                 labels: Sequence[str]) -> DataFrame:
    """The levels measures by amount owed, all counties together, one row per bucket.

    A docket with a flagged row falls in every bucket whose limit is at least its
    balance; a person with every row flagged falls in every bucket whose limit is
    at least the balance of their representative row.  Buckets are cumulative,
    so counts never fall as limits rise.
    """
    spark = df.sparkSession
    per_key = _docket_and_person_rows(docket_rollup(df, flagged, amount), "docket_number", amount=True)
    is_docket = F.col("role") == 0
    counted = per_key.where(
        (is_docket & (F.col("flagged") > 0)) | (~is_docket & F.col("all_flagged"))
    )
    zero = F.lit(0).cast("long")
    contributions = counted.select(
        _covered_buckets(F.when(is_docket, F.col("amount")).otherwise(F.col("placed_amount")), limits)
        .alias("bucket"),
        F.when(is_docket, F.col("flagged")).otherwise(zero).alias("charges_eligible"),
        F.when(is_docket & (F.col("flagged") == F.col("rows")), F.lit(1)).otherwise(zero)
        .alias("cases_fully_eligible"),
        F.when(is_docket & (F.col("flagged") < F.col("rows")), F.lit(1)).otherwise(zero)
        .alias("cases_partially_eligible"),
        F.when(is_docket, zero).otherwise(F.lit(1)).alias("records_fully_eligible"),
    )
    zeros = spark.range(len(limits) + 1).select(
        F.col("id").cast("int").alias("bucket"), *[F.lit(0).cast("long").alias(c) for c in LEVEL_COLUMNS]
    )
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("bucket") + 1)
    return (
        _zero_filled_sum([zeros, contributions], "bucket", LEVEL_COLUMNS)
        .select(label.alias("amount"), *LEVEL_COLUMNS, "bucket")
        .orderBy("bucket")
        .drop("bucket")
    )


# ---------------------------------------------------------------- caseload shapes

def year_spine_fill(counts: DataFrame, first_year: int, last_year: int, keep_later: bool,
                    per: str | None = None, name: str = "n") -> DataFrame:
    """Zero-fill ``counts`` (year, [per], n) on every year ``first_year``..``last_year``.

    With ``per`` each value of that column present in ``counts`` gets its own
    spine.  ``keep_later`` keeps counted years after the spine; otherwise they
    are dropped.
    """
    zero = F.lit(0).cast("long")
    count = F.col(name).cast("long")
    if per is None:
        keys = ["year"]
        years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
        parts = counts.select("year", count.alias(name)).unionByName(
            counts.sparkSession.range(1).select(years, zero.alias(name)))
    else:
        # Every count brings the whole spine of its group, so ``counts`` is read once.
        keys = [per, "year"]
        spine = F.transform(F.sequence(F.lit(first_year), F.lit(last_year)), lambda y: F.struct(y.alias("year"), zero.alias(name)))
        own = F.array(F.struct(F.col("year").cast("int").alias("year"), count.alias(name)))
        parts = counts.select(per, F.inline(F.concat(own, spine)))
    filled = parts.groupBy(*keys).agg(F.sum(name).cast("long").alias(name))
    if not keep_later:
        filled = filled.where(F.col("year") <= F.lit(last_year))
    return filled


def first_years(counts: DataFrame, per: str, n: int) -> DataFrame:
    """Keep the ``n`` smallest years per ``per`` (counts are already one row per year)."""
    w = Window.partitionBy(per).orderBy("year")
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def top_k(counts: DataFrame, per: str, order: Sequence[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows per ``per`` by ``order``."""
    w = Window.partitionBy(per).orderBy(*order)
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def disposition_groups(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Charges per disposition group: text compared ignoring case, untrimmed, labelled
    by its smallest spelling; null is one group.

    Charges are first counted per exact spelling (string grouping keys hash and
    combine map-side); only those few spelling rows reach the ``min`` over a
    string, which Spark aggregates by sorting.
    """
    group = F.lower(F.col("disposition")).alias("_group")
    spellings = df.groupBy(*keys, group, "disposition").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(*keys, "_group").agg(
        F.min("disposition").alias("disposition"), F.sum("n").cast("long").alias("n")
    ).drop("_group")


def union_county_counts(per_county: DataFrame, keys: Sequence[str], distinct: bool = False,
                        name: str = "n") -> DataFrame:
    """Combine per-county counts (county, keys..., n) into totals per ``keys``.

    With ``distinct`` the per-county rows are first merged as a set union, as a
    SQL ``UNION`` of per-county queries would do: a county's row disappears when
    another county has the same key and count.  That reproduces reports built
    that way; the default keeps every county's count.
    """
    rows = per_county.select(*keys, name)
    if distinct:
        rows = rows.distinct()
    return rows.groupBy(*keys).agg(F.sum(name).cast("long").alias(name))
