"""The monthly load and the backfill of pending requests.

``monthly_load`` runs one request end to end: validate it before writing
anything, unpack its two archives into a private staging folder, move them
into Bronze when all their rows are readable, upsert the new rows into Silver,
rebuild Gold and, when a serving database is configured, truncate and reload
its table.

``backfill`` runs every pending request in order.  Both survive being stopped
at any point, if one of them runs at a time.  Progress is kept as small marker
files under the lake:

* ``staged``: the request's Bronze rows are completely written to a private
  staging folder, with the load time they carry;
* ``published``: those files have been moved into the Bronze tables;
* ``done``: Silver and Gold include the request (all pending ones are merged together).

A load that is staged but not published is no part of Bronze yet, even if some
of its files are there.  The next monthly load finishes one that was stopped.

When a backfill restarts, a request marked ``done`` is skipped, unless its run was undone; a ``staged`` request has its
remaining staged files moved (files already moved are gone from staging, so
none moves twice); a request without ``staged`` writes a fresh staging
folder.  Each request's rows therefore enter Bronze exactly once.  The Silver
upsert is null-safe and keyed, so repeating it after a stop changes nothing
but load times.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.operators.state import COMPANIES, PARTNERS, cleaned_rows, unreadable_value
from quadro.plans.lake import Lake, archive_rows, gold_refresh, loaded_rows, now_micros, raw_table, select_archives, silver_merge
from quadro.schemas import LOAD_MONTH
from quadro.sources import discovery, storage

log = logging.getLogger(__name__)

ENTITY_OF_KIND = {"empresas": COMPANIES, "socios": PARTNERS}


class RequestRejected(ValueError):
    """A load request that names a month or archive the registry does not offer."""

    def __init__(self, request_id, status: str, available: list[str]):
        self.request_id, self.status, self.available = request_id, status, available
        shown = ", ".join(available) if available else "none"
        super().__init__(f"request {request_id}: {status}; available: {shown}")


class UnreadableRows(ValueError):
    """Archives of a request that hold a value Silver cannot take; none of their rows were loaded."""


@dataclass(frozen=True)
class JdbcTarget:
    """Where Gold is served: a JDBC URL, table and credentials."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None


def check_request(request: DataFrame, pages) -> tuple[list[tuple[str, str]], int]:
    """Validate one request row; returns its two ``(kind, url)`` archives and the request id.

    ``pages`` is the stored pages or a ``RegistryIndex`` built from them.
    Raises ``RequestRejected`` on any status other than ``ok``.
    """
    index = pages if isinstance(pages, discovery.RegistryIndex) else discovery.RegistryIndex(pages)
    status = discovery.validate_requests(request, index).first()
    if status is None:
        raise ValueError("empty request")
    if status["status"] != "ok":
        raise RequestRejected(status["request_id"], status["status"], list(status["available"]))
    manifest = discovery.archive_manifest(request, index).select("kind", "url").collect()
    return [(r["kind"], r["url"]) for r in sorted(manifest)], status["request_id"]


def _stage(spark, lake, archives, request_id, month, urls, load_time) -> dict:
    """Write the request's raw rows to a fresh staging folder and make sure that Silver can take them.

    Both archives are looked up before anything is written.
    """
    found = [(ENTITY_OF_KIND[kind], select_archives(archives, url)) for kind, url in urls]
    attempt = f"{lake.staging}/request={request_id}/attempt={uuid.uuid4().hex[:12]}"
    for entity, own in found:
        rows = archive_rows(own, entity.name, month, load_time)
        rows.write.mode("errorifexists").partitionBy(LOAD_MONTH).parquet(f"{attempt}/{entity.name}")
    for entity, _ in found:
        value = unreadable_value(raw_table(spark, f"{attempt}/{entity.name}", entity.name), entity)
        if value is not None:
            raise UnreadableRows(f"request {request_id}: cannot read {entity.strict_column} of {entity.name} from '{value}'")
    return {"attempt": attempt, "load_time": load_time, "month": month}


def _publish(spark, lake, info) -> None:
    """Move staged data files into the Bronze tables; files already moved are skipped.

    If a file cannot be moved, those moved before it go back to staging.
    """
    moves, moved = [], []
    attempt_name = info["attempt"].rsplit("/", 1)[-1]
    for entity in (COMPANIES, PARTNERS):
        S.make_dirs(spark, lake.bronze(entity.name))
        anchor = f"/{attempt_name}/{entity.name}/"
        for path in S.list_files_recursive(spark, f"{info['attempt']}/{entity.name}"):
            relative = path.split(anchor, 1)[1]
            if not relative.rsplit("/", 1)[-1].startswith(("_", ".")):
                moves.append((path, f"{lake.bronze(entity.name)}/{relative}"))
    try:
        for path, target in moves:
            if not S.rename(spark, path, target):
                raise OSError(f"could not move {path} into the Bronze table")
            moved.append((path, target))
    except Exception:
        for path, target in reversed(moved):
            S.rename(spark, target, path)
        raise


def _enter_bronze(spark, lake, name: str, info: dict) -> None:
    """Move a staged load into Bronze, or what is left of it if a run was stopped on the way."""
    if not S.path_exists(spark, lake.marker(name, "published")):
        _publish(spark, lake, info)
        S.write_marker(spark, lake.marker(name, "published"), "")


def _merge_and_publish(spark, lake, loads: list[dict], export: JdbcTarget | None) -> DataFrame:
    """Merge the raw rows of one or several loads into Silver, once per entity, and rebuild Gold once."""
    batches = [(info["month"], info["load_time"]) for info in loads]
    for entity in (COMPANIES, PARTNERS):
        rows = loaded_rows(spark, lake, entity.name, batches)
        silver_merge(spark, cleaned_rows(rows, entity), entity, lake.silver(entity.name))
    gold_root = gold_refresh(spark, lake)
    gold = storage.read_table(spark, gold_root)
    if export is not None:
        storage.jdbc_export(gold, export.url, export.table, export.user, export.password, export.driver)
    return gold


def monthly_load(
    spark: SparkSession,
    lake: Lake,
    request: DataFrame,
    pages: DataFrame,
    archives: DataFrame,
    export: JdbcTarget | None = None,
    load_time: int | None = None,
) -> DataFrame:
    """Load one request (a one-row ``load_requests`` DataFrame) through all layers; returns Gold.

    The request is validated before anything is written, and its rows enter
    Bronze only when both archives are unpacked and readable.  Repeating a
    request doubles its Bronze rows but leaves Silver (apart from load times)
    and Gold unchanged.
    """
    urls, request_id = check_request(request, pages)
    month = request.first()["ano_mes"]
    load_time = now_micros() if load_time is None else load_time
    loads = {name: info for name, info in lake.open_loads(spark, until="done").items() if name.startswith("load=")}
    for name, info in loads.items():
        log.warning("finishing %s of %s, which was stopped", name, info["month"])
        _enter_bronze(spark, lake, name, info)
    info = _stage(spark, lake, archives, request_id, month, urls, load_time)
    name = f"load={load_time}-{uuid.uuid4().hex[:8]}"
    S.write_marker(spark, lake.marker(name, "staged"), json.dumps(info))
    try:
        _enter_bronze(spark, lake, name, info)
    except Exception:
        S.rename(spark, lake.marker(name, "staged"), lake.marker(name, "withdrawn"))
        raise
    loads[name] = info
    gold = _merge_and_publish(spark, lake, list(loads.values()), export)
    for name in loads:
        S.write_marker(spark, lake.marker(name, "done"), "")
    return gold


# ---------------------------------------------------------------- backfill


def _forget_undone(spark, lake: Lake, name: str, undone: list[int]) -> None:
    """Set the markers of an undone load aside, so that it can be loaded again.

    The one that names the load time goes last: if this is stopped, the next run goes on.
    """
    text = S.read_marker(spark, lake.marker(name, "staged"))
    if text and (load_time := json.loads(text)["load_time"]) in undone:
        for state in ("done", "published", "staged"):
            if S.path_exists(spark, lake.marker(name, state)):
                S.rename(spark, lake.marker(name, state), lake.marker(name, f"{state}-undone-{load_time}"))


def pending_requests(requests: DataFrame, archives: DataFrame) -> DataFrame:
    """Requests whose month has downloaded archives, in load order."""
    months = archives.select("ano_mes").distinct()
    return requests.join(months, "ano_mes", "left_semi").orderBy("ano_mes", "requested_at", "request_id")


def backfill(
    spark: SparkSession,
    lake: Lake,
    requests: DataFrame,
    pages: DataFrame,
    archives: DataFrame,
    export: JdbcTarget | None = None,
    stop_after: int | None = None,
) -> dict:
    """Load every pending request in order, resuming where a previous run stopped.

    All pending requests enter Bronze first; Silver then takes their rows in
    one merge per entity, and Gold is built once.  Invalid requests, and valid
    ones whose archives were not downloaded or hold an unreadable value, are
    skipped and reported.  ``stop_after`` ends the run after that many steps,
    of which staging a request and publishing it are one each (used to exercise
    restarts).  Returns a report with the requests loaded, skipped and already
    done.
    """
    report = {"loaded": [], "skipped": [], "already_done": []}
    published = {}
    pages = pages if isinstance(pages, discovery.RegistryIndex) else discovery.RegistryIndex(pages)
    statuses = discovery.validate_requests(requests, pages)
    order = pending_requests(requests, archives).join(statuses, "request_id").orderBy(
        "ano_mes", "requested_at", "request_id"
    )
    downloaded = archives.select("url").distinct().withColumn("downloaded", F.lit(True))
    manifest = {}
    for r in discovery.archive_manifest(requests, pages).join(downloaded, "url", "left").collect():
        manifest.setdefault(r["request_id"], []).append((r["kind"], r["url"], bool(r["downloaded"])))
    steps = 0
    undone = lake.undone_times(spark)
    for row in order.collect():
        rid = row["request_id"]
        name = f"request={rid}"
        _forget_undone(spark, lake, name, undone)
        if S.path_exists(spark, lake.marker(name, "done")):
            report["already_done"].append(rid)
            continue
        if row["status"] != "ok":
            report["skipped"].append({"request_id": rid, "status": row["status"], "available": list(row["available"])})
            log.warning("request %s skipped: %s", rid, row["status"])
            continue
        missing = [url for _, url, ok in manifest[rid] if not ok]
        if missing:
            report["skipped"].append({"request_id": rid, "status": "missing_download", "missing": missing})
            log.warning("request %s skipped: archives not downloaded: %s", rid, missing)
            continue
        urls = sorted((kind, url) for kind, url, _ in manifest[rid])
        text = S.read_marker(spark, lake.marker(name, "staged"))
        if text:
            info = json.loads(text)
        else:
            try:
                info = _stage(spark, lake, archives, rid, row["ano_mes"], urls, now_micros())
            except UnreadableRows as error:
                report["skipped"].append({"request_id": rid, "status": "unreadable_rows", "reason": str(error)})
                log.warning("request %s skipped: %s", rid, error)
                continue
            S.write_marker(spark, lake.marker(name, "staged"), json.dumps(info))
        steps += 1
        if stop_after is not None and steps >= stop_after:
            return report
        _enter_bronze(spark, lake, name, info)
        published[rid] = info
        steps += 1
        if stop_after is not None and steps >= stop_after:
            return report
    if published:
        _merge_and_publish(spark, lake, list(published.values()), export)
    for rid in published:
        S.write_marker(spark, lake.marker(f"request={rid}", "done"), "")
        report["loaded"].append(rid)
    return report

