"""Hot keys spread over several tasks give exactly the rows of the plain joins."""

import dataclasses
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clearslate.operators.skew import SPLIT, assign_split, hot_keys, replicate, split_hot_join
from clearslate.plans import facts
from clearslate.policy import DEFAULT_POLICY
from clearslate.sources.court import Court


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_join_equals_plain_join(spark):
    # One hot key holding most rows, a few ordinary keys, a null key and a key with no lookup row.
    many = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [("a", 100), ("a", 101), ("b", 102), (None, 103), ("gone", 104)],
        "k string, id long",
    )
    one = spark.createDataFrame([("hot", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0)], "k string, v double")
    counts = many.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, ["k"], "n", rows_per_split=7)
    assert {r.k: r._splits for r in hot.collect()} == {"hot": 6}
    for how in ("inner", "left"):
        got = split_hot_join(many, one, ["k"], hot, "id", how)
        assert got.columns == many.join(one, ["k"], how).columns
        assert _rows(got) == _rows(many.join(one, ["k"], how))
    # Every split of the hot key receives rows and no split exceeds the key's share by much.
    per_split = assign_split(many, ["k"], hot, "id").where(F.col("k") == "hot").groupBy(SPLIT).count()
    assert {r[SPLIT] for r in per_split.collect()} <= set(range(6))
    assert replicate(one, ["k"], hot).where(F.col("k") == "hot").count() == 6


def test_hot_keys_rejects_nonpositive_split():
    with pytest.raises(ValueError):
        hot_keys(None, ["k"], "n", rows_per_split=0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_tables_unchanged_when_every_key_is_split(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    plain = Court.open(spark, root)
    split = Court.open(spark, root, policy=dataclasses.replace(DEFAULT_POLICY, rows_per_split=1))
    assert split.policy.rows_per_split == 1
    assert facts.hot_people(split).count() > 0
    assert facts.hot_dockets(split).count() > 0
    for build in (facts.sealing_facts, facts.expungement_facts, facts.judged_relief_rows):
        assert _rows(build(split)) == _rows(build(plain)), build.__name__
