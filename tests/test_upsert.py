"""Dedup and upsert semantics: NULL keys, reruns, and independence from input partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadro.operators.upsert import dedup_by_key, merge_upsert

SCHEMA = "k string, v int"


def rows(df):
    return sorted(df.collect(), key=lambda r: (r["k"] is None, r["k"] or "", r["v"]))


def test_merge_with_equality_keeps_null_keys_apart(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], SCHEMA)
    source = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], SCHEMA)
    got = [tuple(r) for r in rows(merge_upsert(target, source, ["k"]))]
    assert sorted(got, key=str) == sorted([("a", 1), ("b", 2), ("c", 2), (None, 1), (None, 2)], key=str)


def test_null_safe_merge_matches_null_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], SCHEMA)
    source = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], SCHEMA)
    got = [tuple(r) for r in rows(merge_upsert(target, source, ["k"], null_safe=True))]
    assert sorted(got, key=str) == sorted([("a", 1), ("b", 2), ("c", 2), (None, 2)], key=str)


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
sides = st.lists(st.tuples(keys, st.integers(0, 9)), max_size=8)


def unique(side):
    seen, out = set(), []
    for k, v in side:
        if k not in seen:
            seen.add(k)
            out.append((k, v))
    return out


@settings(max_examples=15, deadline=None)
@given(target=sides, source=sides)
def test_null_safe_upsert_is_idempotent_and_covers_both_key_sets(spark, target, source):
    t = spark.createDataFrame(unique(target), SCHEMA)
    s = spark.createDataFrame(unique(source), SCHEMA)
    once = merge_upsert(t, s, ["k"], null_safe=True)
    twice = merge_upsert(once, s, ["k"], null_safe=True)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {r["k"] for r in once.collect()} == {k for k, _ in unique(target)} | {k for k, _ in unique(source)}
    assert once.count() == len({k for k, _ in unique(target)} | {k for k, _ in unique(source)})


def test_dedup_ignores_input_partitioning(spark):
    data = [(f"k{i % 7}" if i % 11 else None, i) for i in range(200)]
    df = spark.createDataFrame(data, SCHEMA)
    order = [F.col("v").desc()]
    a = rows(dedup_by_key(df.repartition(1), ["k"], order))
    b = rows(dedup_by_key(df.repartition(13, "v"), ["k"], order))
    assert a == b
    assert len(a) == 8  # seven keys and the NULL key
