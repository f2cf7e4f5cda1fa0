"""Tables that a stream keeps in parts: newest rows win, parts are merged, and replays or half-written parts change nothing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from quadro import session as S
from quadro.operators.upsert import dedup_by_key
from quadro.streaming.parts import MERGED_PARTS, BatchParts


def _table(spark):
    return BatchParts(S.new_run_dir(spark, "test-parts"), partial(dedup_by_key, keys=["key"], order=[F.desc("batch")]))


def _rows(spark, batch):
    # Each batch holds its own key, one that every batch holds, and a null key.
    return spark.createDataFrame([(f"own{batch}", batch), ("shared", batch), (None, batch)], "key string, batch long")


def test_newest_rows_win_and_parts_stay_few(spark):
    table = _table(spark)
    assert table.read(spark) is None
    last = MERGED_PARTS**2 + 1
    for batch in range(last + 1):
        table.add(_rows(spark, batch).coalesce(1), batch)
        table.merge(spark, batch)
        assert len(table._current(spark)) < 2 * MERGED_PARTS
    expected = {(f"own{b}", b) for b in range(last + 1)} | {("shared", last), (None, last)}
    found = [tuple(r) for r in table.read(spark).collect()]
    assert len(found) == len(expected) and set(found) == expected
    # One part of 64 batches and two of one batch each.
    assert [first for first, _ in table._current(spark)] == [last, last - 1, 0]


def test_replayed_and_unfinished_parts_change_nothing(spark):
    table = _table(spark)
    for batch in (0, 1, 1):
        table.add(_rows(spark, batch), batch)
    S.make_dirs(spark, f"{table.root}/batches-0-7-unfinished")
    assert {tuple(r) for r in table.read(spark).collect()} == {("own0", 0), ("own1", 1), ("shared", 1), (None, 1)}
    assert table.rows(spark).count() == 6
