"""Compaction of the raw tables, which only ever grow by appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.schemas import COMPANY_COLUMNS, LOAD_MONTH, LOAD_TIME, PARTNER_COLUMNS
from quadro.sources import storage


def without_repeats(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct line of each month once, as stored, with the time it was first loaded."""
    lines = raw.groupBy(*columns, LOAD_MONTH).agg(F.min(LOAD_TIME).alias(LOAD_TIME))
    return lines.select(*columns, LOAD_TIME, LOAD_MONTH)


def compact_raw_tables(companies: DataFrame, partners: DataFrame, root: str) -> tuple[str, str]:
    """Store both raw tables under ``root`` without repeated lines, each month in few files; returns their roots.

    Both are written whole before either becomes its table's new version, so
    readers keep the previous versions until then, also if the job stops.
    """
    spark = companies.sparkSession
    tables = {f"{root}/companies": without_repeats(companies, COMPANY_COLUMNS), f"{root}/partners": without_repeats(partners, PARTNER_COLUMNS)}
    pending = {table: storage.write_pending(rows, table, [LOAD_MONTH]) for table, rows in tables.items()}
    for table, path in pending.items():
        storage.publish_pending(spark, table, path)
    return tuple(tables)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw tables compacted into fresh tables; returns the compacted company rows."""
    raw = (storage.input_table(spark, data_dir, name) for name in ("companies_raw", "partners_raw"))
    companies, _ = compact_raw_tables(*raw, S.new_run_dir(spark, "compaction"))
    return storage.read_table(spark, companies)
