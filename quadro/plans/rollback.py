"""Undoing the most recent load run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.plans.lake import Lake, gold_refresh, raw_table, without_loads
from quadro.plans.states import rebuild_silver
from quadro.schemas import LOAD_TIME
from quadro.sources import storage


def undo_last_load(spark: SparkSession, lake: Lake) -> int:
    """Take the newest load run out of a lake; returns its load time in microseconds since the epoch.

    Both current-state tables and Gold are rebuilt as new versions without the
    run's rows, while readers keep the previous ones.  The run is then noted
    as undone, which takes its rows out of Bronze without rewriting any raw
    file.  A stop before that note leaves the run in place, and calling this
    again undoes the same run.  A backfill loads the requests of an undone run
    again.  Streamed rows are refused: their batches stamp companies and
    partners at different times, so only half of what arrived would go.
    """
    raw = {name: lake.bronze_rows(spark, name) for name in ("companies", "partners")}
    times = [rows.agg(F.max(F.unix_micros(LOAD_TIME))).first()[0] for rows in raw.values()]
    if not any(times):
        raise storage.EmptyInput("there is no load to undo")
    newest = max(t for t in times if t is not None)
    for name in raw:
        if S.path_exists(spark, f"{lake.streamed_root}/{name}/{storage.STREAM_LOG}"):
            streamed = raw_table(spark, f"{lake.streamed_root}/{name}", name).agg(F.max(F.unix_micros(LOAD_TIME))).first()[0]
            if streamed == newest:
                raise ValueError(f"the newest {name} rows were streamed; they cannot be undone as one run")
    rebuild_silver(spark, lake, *(without_loads(rows, [newest]) for rows in raw.values()))
    gold_refresh(spark, lake)
    spark.range(1).select(F.lit(newest).alias("load_time")).write.mode("append").parquet(lake.undone)
    return newest


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-company metrics as they are without the most recent load run."""
    history = {name: f"{data_dir}/{name}_raw.parquet" for name in ("companies", "partners")}
    lake = Lake(S.new_run_dir(spark, "rollback"), history)
    undo_last_load(spark, lake)
    return storage.read_table(spark, lake.gold)
