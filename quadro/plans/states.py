"""Current-state and per-company metric jobs over the raw history.

The raw tables are Bronze.  These jobs derive Silver (current state per key)
and Gold (per-company partner metrics) from them, write the tables their
descriptions name, and return what they computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.functions import cleaning as C
from quadro.operators.metrics import company_partner_metrics, estimated_partner_counts, partner_metrics
from quadro.operators.state import (
    COMPANIES,
    PARTNERS,
    Entity,
    cleaned_rows,
    company_size_state,
    current_state,
    latest_rows,
    partner_keys,
    stamp,
    state_as_of,
)
from quadro.operators.upsert import dedup_by_key, merge_upsert
from quadro.plans.lake import Lake, now_micros, silver_merge
from quadro.schemas import LOAD_MONTH, LOAD_TIME
from quadro.sources import storage
from quadro.sources.storage import input_table


def _raw(spark, data_dir, entity: Entity) -> DataFrame:
    return input_table(spark, data_dir, f"{entity.name}_raw")


def fold_history(spark: SparkSession, raw: DataFrame, entity: Entity, table_root: str, batches: int = 2) -> str:
    """Load the raw history month by month into the current-state table at ``table_root``.

    The earliest month creates the table; later months are upserted by key.
    Months are applied in ascending order, in ``batches`` upserts: a batch of
    consecutive months is reduced to the newest row per key first, which is
    what applying its months one by one would leave.  Returns the version
    written last.
    """
    months = [r[0] for r in raw.select(LOAD_MONTH).distinct().orderBy(LOAD_MONTH).collect()]
    if not months:
        raise storage.EmptyInput("no raw rows to load")
    groups = [months[:1]]
    rest = months[1:]
    if rest:
        size = max(1, -(-len(rest) // max(1, batches - 1)))
        groups += [rest[i : i + size] for i in range(0, len(rest), size)]
    version = None
    for group in groups:
        batch = raw.where(F.col(LOAD_MONTH).isin(group))
        version = silver_merge(spark, cleaned_rows(batch, entity), entity, table_root, load_time=now_micros())
    return version


def silver_merge_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state company table after folding every loaded month into it."""
    root = Lake(S.new_run_dir(spark, "silver-companies")).silver("companies")
    fold_history(spark, _raw(spark, data_dir, COMPANIES), COMPANIES, root)
    return storage.read_table(spark, root)


def silver_merge_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state partner table after folding every loaded month into it."""
    root = Lake(S.new_run_dir(spark, "silver-partners")).silver("partners")
    fold_history(spark, _raw(spark, data_dir, PARTNERS), PARTNERS, root)
    return storage.read_table(spark, root)


def rebuild_silver(spark: SparkSession, lake: Lake, raw_companies: DataFrame, raw_partners: DataFrame) -> dict[str, str]:
    """Rebuild both current-state tables from the whole history in one pass each.

    The newest month wins per key regardless of load time.  Both tables are
    first written completely beside the current ones; only then do both
    become current, by two folder renames.  Until then readers keep seeing
    the previous tables.
    """
    load_time = now_micros()
    pending = {}
    for entity, raw in ((COMPANIES, raw_companies), (PARTNERS, raw_partners)):
        rows = current_state(raw, entity, load_time=load_time)
        pending[entity.name] = storage.write_pending(rows, lake.silver(entity.name), [LOAD_MONTH])
    return {
        name: storage.publish_pending(spark, lake.silver(name), path) for name, path in pending.items()
    }


def silver_rebuild_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both current-state tables rebuilt from all raw months; returns the company table."""
    lake = Lake(S.new_run_dir(spark, "silver-rebuild"))
    written = rebuild_silver(spark, lake, _raw(spark, data_dir, COMPANIES), _raw(spark, data_dir, PARTNERS))
    return spark.read.parquet(written["companies"])


def gold_from_raw(raw_companies: DataFrame, raw_partners: DataFrame) -> DataFrame:
    """Gold computed straight from the raw history.

    Companies contribute the size code of their current row; partners
    contribute only key columns, whose metrics equal those of the stored
    partner state (which never deletes a key).
    """
    return company_partner_metrics(company_size_state(raw_companies), partner_keys(raw_partners))


def gold_company_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current company: distinct partner documents, any foreign partner, target flag.

    Writes the unpartitioned Gold table (replacing its contents) and returns
    what the table holds afterwards.
    """
    gold = gold_from_raw(_raw(spark, data_dir, COMPANIES), _raw(spark, data_dir, PARTNERS))
    location = storage.table_overwrite(gold, Lake(S.new_run_dir(spark, "gold")).gold)
    return storage.read_table(spark, location)


def company_state_as_of(spark: SparkSession, data_dir: str, month: str = "2024-06") -> DataFrame:
    """The current-state company table as it stood after ``month``."""
    return state_as_of(_raw(spark, data_dir, COMPANIES), COMPANIES, month)


def initial_partner_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partner state from the earliest month when nothing exists at the target."""
    raw = _raw(spark, data_dir, PARTNERS)
    first = raw.select(F.min(LOAD_MONTH)).first()[0]
    rows = stamp(latest_rows(cleaned_rows(raw.where(F.col(LOAD_MONTH) == first), PARTNERS), PARTNERS), PARTNERS)
    root = Lake(S.new_run_dir(spark, "initial-load")).silver("partners")
    storage.initial_load(rows, root)
    return storage.read_table(spark, root)


def raw_partner_order() -> list:
    """Order choosing the surviving raw partner row per key: newest month, newest
    load, then name and role code ascending with NULL first."""
    return [
        F.col("ano_mes").desc_nulls_last(),
        F.col("dataCarga").desc_nulls_last(),
        F.col("nome_socio").asc_nulls_first(),
        F.col("codigo_qualificacao_socio").asc_nulls_first(),
    ]


def dedup_raw_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw partner row per (cnpj, documento_socio, tipo_socio) as stored, NULLs equal."""
    raw = _raw(spark, data_dir, PARTNERS)
    return dedup_by_key(raw, PARTNERS.key, raw_partner_order())


UPSERT_TARGET_MONTH = "2024-12"
UPSERT_SOURCE_MONTH = "2025-01"


def _month_companies(raw: DataFrame, month: str) -> DataFrame:
    rows = raw.where(F.col(LOAD_MONTH) == month).select(
        C.blank_to_null("cnpj").alias("cnpj"), "razao_social", "cod_porte", LOAD_MONTH, LOAD_TIME
    )
    order = [F.col(LOAD_TIME).desc(), F.col("razao_social").asc_nulls_first(), F.col("cod_porte").asc_nulls_first()]
    return dedup_by_key(rows, ["cnpj"], order).drop(LOAD_TIME)


def _upsert_months(spark: SparkSession, data_dir: str, null_safe: bool) -> DataFrame:
    raw = _raw(spark, data_dir, COMPANIES)
    target = _month_companies(raw, UPSERT_TARGET_MONTH)
    source = _month_companies(raw, UPSERT_SOURCE_MONTH)
    return merge_upsert(target, source, ["cnpj"], null_safe=null_safe)


def merge_upsert_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month of companies upserted into the previous month's, keys compared with '='."""
    return _upsert_months(spark, data_dir, null_safe=False)


def merge_upsert_months_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month of companies upserted into the previous month's, a NULL key matching a NULL key."""
    return _upsert_months(spark, data_dir, null_safe=True)


def distinct_partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned company number: distinct cleaned partner documents over the whole history."""
    return partner_metrics(partner_keys(_raw(spark, data_dir, PARTNERS))).select("cnpj", "qtde_socios")


def any_foreign_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned company number: whether any partner row over the whole history is foreign."""
    return partner_metrics(partner_keys(_raw(spark, data_dir, PARTNERS))).select("cnpj", "flag_socio_estrangeiro")


def approx_partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned company number: an estimate of its distinct partner documents.

    Each company's documents go into one mergeable sketch, built map-side.
    """
    return estimated_partner_counts(partner_keys(_raw(spark, data_dir, PARTNERS)))


def approx_companies_per_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per load month: an estimate of the distinct cleaned company numbers in its raw rows."""
    raw = _raw(spark, data_dir, COMPANIES)
    return raw.groupBy(LOAD_MONTH).agg(
        F.approx_count_distinct(C.blank_to_null("cnpj"), rsd).cast("bigint").alias("est_companies")
    )
