"""The three layers of the registry lake and the jobs that fill them.

A ``Lake`` is a root folder holding::

    bronze/companies, bronze/partners   append tables, partitioned by ano_mes
    streamed/companies, streamed/partners   raw rows that a stream appends, same layout
    silver/companies, silver/partners   replaced tables (versions), partitioned by ano_mes
    gold/company_partners               replaced table (versions), unpartitioned
    undone                              load times of undone runs, whose raw rows no longer count

Jobs:

* ``bronze_ingest``: archives → rows bound by position → stamped → appended;
* ``silver_merge``: cleaned rows → one per key → upserted into the current state;
* ``gold_refresh``: current states → per-company metrics → Gold replaced.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.functions.cleaning import load_time_literal
from quadro.operators.metrics import company_partner_metrics
from quadro.operators.normalize import with_load_metadata
from quadro.operators.state import Entity, latest_rows, stamp
from quadro.operators.upsert import merge_upsert, upsert_newest
from quadro.schemas import COMPANY_RAW_SCHEMA, LOAD_MONTH, LOAD_TIME, PARTNER_RAW_SCHEMA, with_metadata
from quadro.sources import storage
from quadro.sources.archives import parse_lines, unzip_archives

RAW_LAYOUT = {"companies": COMPANY_RAW_SCHEMA, "partners": PARTNER_RAW_SCHEMA}


def now_micros() -> int:
    """The current instant in microseconds since the epoch: one load time for a whole run."""
    return time.time_ns() // 1000


def raw_table(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """The rows of a raw table folder; none if only archives without lines were appended."""
    return spark.read.schema(with_metadata(RAW_LAYOUT[entity])).parquet(path)


def without_loads(rows: DataFrame, load_times: list[int]) -> DataFrame:
    """Raw rows but for those of some load runs, given by their load times in microseconds since the epoch."""
    for load_time in load_times:
        rows = rows.where(~F.col(LOAD_TIME).eqNullSafe(load_time_literal(load_time)))
    return rows


@dataclass(frozen=True)
class Lake:
    """Folders of one lake.  ``history`` names, per entity, raw history kept
    elsewhere (read-only), which counts as part of Bronze without being copied."""

    root: str
    history: dict[str, str] = field(default_factory=dict)

    def bronze(self, entity: str) -> str:
        """Where this lake appends raw rows of ``entity``."""
        return f"{self.root}/bronze/{entity}"

    @property
    def streamed_root(self) -> str:
        """Where a stream appends raw rows: folders of its own, as Spark reads only the
        stream's files from a folder that a stream has written to."""
        return f"{self.root}/streamed"

    def bronze_rows(self, spark: SparkSession, entity: str) -> DataFrame:
        """All raw rows of ``entity``: the kept history plus everything loaded or streamed here.

        Undone runs are left out, and so are loads whose files are still being
        moved in: a load is seen whole or not at all.
        """
        parts = []
        if entity in self.history:
            parts.append(spark.read.parquet(self.history[entity]))
        if S.path_exists(spark, self.bronze(entity)):
            parts.append(raw_table(spark, self.bronze(entity), entity))
        if S.path_exists(spark, f"{self.streamed_root}/{entity}/{storage.STREAM_LOG}"):
            parts.append(raw_table(spark, f"{self.streamed_root}/{entity}", entity))
        if not parts:
            raise storage.EmptyInput(f"no raw {entity} rows in the lake at {self.root}")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        moving = [load["load_time"] for load in self.open_loads(spark, until="published").values()]
        return without_loads(out, self.undone_times(spark) + moving)

    def undone_times(self, spark: SparkSession) -> list[int]:
        """Load times of undone runs, in microseconds since the epoch."""
        return [row["load_time"] for row in spark.read.parquet(self.undone).collect()] if S.path_exists(spark, self.undone) else []

    def marker(self, load: str, state: str) -> str:
        """The small file that tells that a load has reached a state."""
        return f"{self.progress}/{load}.{state}"

    def open_loads(self, spark: SparkSession, until: str) -> dict[str, dict]:
        """Loads that are staged but have not reached the state ``until``, by name, with what staging noted."""
        names = {name for name, _ in S.list_children(spark, self.progress)}
        loads = sorted(name.removesuffix(".staged") for name in names if name.endswith(".staged"))
        return {load: json.loads(S.read_marker(spark, self.marker(load, "staged"))) for load in loads if f"{load}.{until}" not in names}

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/company_partners"

    @property
    def undone(self) -> str:
        return f"{self.root}/undone"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/quarantine/{entity}"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"


def archive_rows(archives: DataFrame, entity: str, month: str, load_time: int, encoding: str = "utf-8") -> DataFrame:
    """The lines of ``archives`` bound by position to the entity's raw layout, stamped with month and load time.

    Every member of every archive is read, at any depth and with any name.
    A ZIP member can only be inflated front to back, so one archive is
    unpacked by one task.  Its lines are then spread evenly, so a large
    archive is parsed and written by many tasks, in files of the advisory size.
    """
    lines = unzip_archives(archives, encoding=encoding).select("line").hint("rebalance")
    rows = parse_lines(lines, RAW_LAYOUT[entity])
    return with_load_metadata(rows, month, load_time)


def select_archives(archives: DataFrame, url: str) -> DataFrame:
    """Downloaded archives fetched from exactly ``url``; raises when there is none."""
    chosen = archives.where(F.col("url") == F.lit(url))
    if chosen.isEmpty():
        raise storage.EmptyInput(f"no downloaded archive for {url}")
    return chosen


def bronze_ingest(
    archives: DataFrame,
    entity: str,
    url: str,
    month: str,
    bronze_path: str,
    load_time: int | None = None,
    encoding: str = "utf-8",
) -> int:
    """Append one month's archive to the raw table of ``entity``; returns the load time used.

    Raises ``EmptyInput`` when no archive was downloaded from ``url``.
    """
    load_time = now_micros() if load_time is None else load_time
    rows = archive_rows(select_archives(archives, url), entity, month, load_time, encoding)
    storage.partitioned_append(rows, bronze_path, balance=False)
    return load_time


def loaded_rows(spark: SparkSession, lake: Lake, entity: str, loads: list[tuple[str, int]]) -> DataFrame:
    """The raw rows that some loads appended, each given by its month and load time; only those months are read."""
    rows = raw_table(spark, lake.bronze(entity), entity).where(F.col(LOAD_MONTH).isin([month for month, _ in loads]))
    own = [(F.col(LOAD_MONTH) == month) & (F.col(LOAD_TIME) == load_time_literal(time)) for month, time in loads]
    return rows.where(reduce(or_, own))


def silver_merge(
    spark: SparkSession,
    cleaned: DataFrame,
    entity: Entity,
    table_root: str,
    load_time: int | None = None,
    null_safe: bool = True,
) -> str:
    """Upsert cleaned rows into the current-state table of ``entity``; returns the written version.

    The rows are first reduced to one per key (the newest month wins).  When
    no table exists the rows create it, partitioned by month.  Otherwise, with
    ``null_safe`` (the default), NULL keys match each other and per key the
    row of the greatest month is kept, the incoming one on a tie: a rerun of a
    month adds no rows, and a month loaded late never replaces a newer row.
    Without ``null_safe`` keys compare with ``=`` and every incoming row
    replaces its match.  Nothing is deleted.  The previous version stays
    readable until the new one is committed.
    """
    source = stamp(latest_rows(cleaned, entity), entity, load_time)
    if not storage.table_exists(spark, table_root):
        return storage.initial_load(source, table_root)
    target = storage.read_table(spark, table_root)
    if null_safe:
        merged = upsert_newest(target, source, entity.key)
        return storage.write_version(merged, table_root, [LOAD_MONTH])
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = merge_upsert(target, source, entity.key)
        return storage.write_version(merged, table_root, [LOAD_MONTH])
    finally:
        source.unpersist()


def gold_rows(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """The Gold rows for the given current company and partner states."""
    return company_partner_metrics(companies, partners)


def gold_refresh(spark: SparkSession, lake: Lake) -> str:
    """Rebuild Gold from the current Silver tables; returns Gold's location."""
    companies = storage.read_table(spark, lake.silver("companies"))
    partners = storage.read_table(spark, lake.silver("partners"))
    return storage.table_overwrite(gold_rows(companies, partners), lake.gold)
