"""Linking dockets into likely people across counties.

Two dockets link when their person keys are equal (in any county), or when
their trimmed, lower-cased first and last names and birth date are all present
and equal.  People are the connected components of these links.

Rather than joining dockets with dockets (quadratic inside a name), the graph is
built on *identity keys*: every docket contributes one edge between its person
key and its name-and-birth-date key.  Labels -- the smallest docket number seen
-- propagate over those edges until nothing changes; each round is two
key-level joins and aggregations (combined map-side), and the label table is
checkpointed every round so the lineage stays short.

The unknown defendant (no name, birth date or gender) shares one person key
over a large share of all dockets, and its cluster is as large; the joins that
hand labels and cluster sizes back to dockets spread such keys over several
tasks (``operators/skew.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.identity import person_id, person_key
from clearslate.operators.materialize import materialize
from clearslate.operators.skew import DEFAULT_ROWS_PER_SPLIT, fetch_hot_keys, split_hot_join


def identity_keys(cases: DataFrame) -> DataFrame:
    """docket_number, person key and name-and-birth-date key (null when a part is missing)."""
    first = F.lower(F.trim(F.col("first_name")))
    last = F.lower(F.trim(F.col("last_name")))
    name_key = F.when(
        first.isNotNull() & last.isNotNull() & F.col("dob").isNotNull(),
        F.to_json(F.struct(first.alias("f"), last.alias("l"), F.col("dob").alias("d"))),
    )
    pid = person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender"))
    return cases.select("docket_number", person_key(pid).alias("pkey"), name_key.alias("nkey"))


def person_clusters(cases: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """docket_number, cluster_id (smallest docket of its cluster), cluster_size."""
    keys = materialize(identity_keys(cases))
    first = materialize(keys.groupBy("pkey").agg(F.min("docket_number").alias("label"), F.count(F.lit(1)).alias("n")))
    hot_pkeys = fetch_hot_keys(first, ["pkey"], "n", rows_per_split)
    labels = first.select("pkey", "label")
    edges = materialize(keys.where(F.col("nkey").isNotNull()).select("pkey", "nkey").distinct())
    while True:
        by_name = edges.join(labels, "pkey").groupBy("nkey").agg(F.min("label").alias("name_label"))
        reached = edges.join(by_name, "nkey").groupBy("pkey").agg(F.min("name_label").alias("reached"))
        updated = materialize(
            labels.join(reached, "pkey", "left").select(
                "pkey", F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label")
            )
        )
        changed = updated.alias("n").join(labels.alias("o"), "pkey").where(F.col("n.label") != F.col("o.label")).count()
        labels = updated
        if changed == 0:
            break
    clustered = materialize(
        split_hot_join(keys, labels, ["pkey"], hot_pkeys, "docket_number")
        .select("docket_number", F.col("label").alias("cluster_id"))
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    hot_clusters = fetch_hot_keys(sizes, ["cluster_id"], "cluster_size", rows_per_split)
    return split_hot_join(clustered, sizes, ["cluster_id"], hot_clusters, "docket_number").select(
        "docket_number", "cluster_id", "cluster_size"
    )
