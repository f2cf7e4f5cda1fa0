"""Jobs that must survive a stop: the backfill and both streams give the results of an uninterrupted run."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from quadro import session as S
from quadro.plans.lake import Lake
from quadro.plans.loads import seed_lake
from quadro.plans.monthly import backfill
from quadro.plans.states import gold_from_raw
from quadro.sources import storage
from quadro.sources.storage import input_table
from quadro.streaming import gold as SG
from tests.conftest import assert_same_rows, spark_rows


def _inputs(spark, folder):
    return (
        input_table(spark, folder, "load_requests"),
        input_table(spark, folder, "registry_pages"),
        input_table(spark, folder, "registry_archives"),
    )


def _bronze_counts(spark, lake):
    return {name: spark.read.parquet(lake.bronze(name)).count() for name in ("companies", "partners")}


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001):
    requests, pages, archives = _inputs(spark, sf0001)
    whole = Lake(S.new_run_dir(spark, "test-backfill-whole"))
    seed_lake(spark, sf0001, whole)
    report = backfill(spark, whole, requests, pages, archives)
    assert report["loaded"], "expected some loadable requests"
    return whole, report


@pytest.mark.parametrize("stop_after", [1, 4])
def test_backfill_resumes_without_loading_twice(spark, sf0001, uninterrupted, stop_after):
    requests, pages, archives = _inputs(spark, sf0001)
    whole, report = uninterrupted

    cut = Lake(S.new_run_dir(spark, "test-backfill-cut"))
    seed_lake(spark, sf0001, cut)
    backfill(spark, cut, requests, pages, archives, stop_after=stop_after)
    second = backfill(spark, cut, requests, pages, archives)
    third = backfill(spark, cut, requests, pages, archives)
    assert third["loaded"] == [] and sorted(third["already_done"]) == sorted(report["loaded"])
    assert second["skipped"] == report["skipped"]
    assert _bronze_counts(spark, cut) == _bronze_counts(spark, whole)
    assert_same_rows(spark_rows(storage.read_table(spark, cut.gold)), spark_rows(storage.read_table(spark, whole.gold)))


def _split_archives(spark, folder, out):
    """Write the downloaded archives as one Parquet file per archive, as downloads would arrive."""
    arch = input_table(spark, folder, "registry_archives")
    ids = sorted(r.archive_id for r in arch.select("archive_id").collect())
    for i in ids:
        arch.where(F.col("archive_id") == i).coalesce(1).write.parquet(f"{out}/archive={i}")
    return arch, len(ids)


def test_streaming_gold_equals_batch_gold_after_restart(spark, sf0001):
    run = S.new_run_dir(spark, "test-stream-gold")
    for name in ("companies_raw", "partners_raw"):
        raw = input_table(spark, sf0001, name)
        months = sorted(r[0] for r in raw.select("ano_mes").distinct().collect())
        # arrive in load-time order: one file per month, newest months first to exercise late data
        for i, m in enumerate(reversed(months)):
            raw.where(F.col("ano_mes") == m).coalesce(1).write.parquet(f"{run}/in/{name}/part={i:04d}")

    def stream():
        return SG.tagged_union(
            SG.raw_stream(spark, f"{run}/in/companies_raw", "*.parquet", max_files_per_trigger=4),
            SG.raw_stream(spark, f"{run}/in/partners_raw", "*.parquet", max_files_per_trigger=4),
        )

    first = SG.start_refresh(stream(), f"{run}/tables", f"{run}/checkpoint", available_now=False)
    deadline = time.time() + 60
    while time.time() < deadline and len(first.recentProgress) < 2:
        time.sleep(0.2)
    first.stop()
    again = SG.start_refresh(stream(), f"{run}/tables", f"{run}/checkpoint")
    again.awaitTermination()
    got = SG.GoldRefresher(f"{run}/tables").gold(spark)
    expected = gold_from_raw(input_table(spark, sf0001, "companies_raw"), input_table(spark, sf0001, "partners_raw"))
    assert_same_rows(spark_rows(got), spark_rows(expected))
