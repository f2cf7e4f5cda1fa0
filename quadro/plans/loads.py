"""End-to-end load jobs over the given history: one request, or every pending request.

The given raw tables are the lake's Bronze history, read where they are;
new rows are appended to the lake's own Bronze folders.  A job first
rebuilds Silver from that history in one pass, then runs the requested loads
against it and returns Gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.plans.lake import Lake, gold_refresh
from quadro.plans.monthly import JdbcTarget, backfill, monthly_load, pending_requests
from quadro.plans.states import rebuild_silver
from quadro.sources import discovery, storage
from quadro.sources.storage import input_table


def history_lake(spark: SparkSession, data_dir: str, label: str) -> Lake:
    """A fresh lake whose Bronze history is the given raw tables, read in place."""
    history = {name: f"{data_dir.rstrip('/')}/{name}_raw.parquet" for name in ("companies", "partners")}
    return Lake(S.new_run_dir(spark, label), history)


def seed_lake(spark: SparkSession, data_dir: str, lake: Lake) -> None:
    """Build the lake's Silver from its Bronze history in one pass."""
    raw = {name: input_table(spark, data_dir, f"{name}_raw") for name in ("companies", "partners")}
    rebuild_silver(spark, lake, raw["companies"], raw["partners"])


def first_loadable_request(requests: DataFrame, pages, archives: DataFrame) -> DataFrame:
    """The first pending request, in load order, that is valid and whose two archives were downloaded.

    Found on the driver as one small row, so that the load that follows works
    on a fixed request rather than re-deriving it.
    """
    ok = discovery.validate_requests(requests, pages).where(F.col("status") == "ok").select("request_id")
    urls = archives.select("url").distinct()
    downloaded = (
        discovery.archive_manifest(requests, pages)
        .join(urls, "url", "left_semi")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2)
        .select("request_id")
    )
    candidates = pending_requests(requests, archives).join(ok, "request_id", "left_semi").join(
        downloaded, "request_id", "left_semi"
    )
    first = candidates.orderBy("ano_mes", "requested_at", "request_id").select("request_id").first()
    if first is None:
        raise storage.EmptyInput("no pending request is valid with both archives downloaded")
    return requests.where(F.col("request_id") == F.lit(first["request_id"]))


def monthly_load_first_request(spark: SparkSession, data_dir: str, export: JdbcTarget | None = None) -> DataFrame:
    """Gold after loading the first valid pending request on top of the given history."""
    lake = history_lake(spark, data_dir, "monthly-load")
    seed_lake(spark, data_dir, lake)
    requests = input_table(spark, data_dir, "load_requests")
    index = discovery.RegistryIndex(input_table(spark, data_dir, "registry_pages"))
    archives = input_table(spark, data_dir, "registry_archives")
    request = first_loadable_request(requests, index, archives)
    return monthly_load(spark, lake, request, index, archives, export=export)


def monthly_backfill(spark: SparkSession, data_dir: str, export: JdbcTarget | None = None) -> DataFrame:
    """Gold after loading every pending request in order on top of the given history."""
    lake = history_lake(spark, data_dir, "backfill")
    seed_lake(spark, data_dir, lake)
    requests = input_table(spark, data_dir, "load_requests")
    pages = input_table(spark, data_dir, "registry_pages")
    archives = input_table(spark, data_dir, "registry_archives")
    report = backfill(spark, lake, requests, pages, archives, export=export)
    if not report["loaded"]:
        gold_refresh(spark, lake)
    return storage.read_table(spark, lake.gold)
