"""Cleaning functions applied to the values found in the raw tables.

Each job takes the distinct values of one raw column (NULL being one value)
and shows what a cleaning function makes of them, so that a change to a
function can be reviewed against every value the registry actually sent.
Distinct values are found with a map-side-combined aggregate before the
function runs, so the function runs once per value, not once per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import cleaning as C
from quadro.operators.normalize import normalize_companies, normalize_partners, with_load_metadata
from quadro.plans.lake import now_micros
from quadro.sources.storage import input_table


def _distinct_values(spark: SparkSession, data_dir: str, table: str, column: str) -> DataFrame:
    return input_table(spark, data_dir, table).select(F.col(column).alias("raw_value")).distinct()


def _apply(values: DataFrame, fn) -> DataFrame:
    return values.select("raw_value", fn(F.col("raw_value")).alias("result"))


def blank_to_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company registration numbers with spaces trimmed and blanks made NULL."""
    return _apply(_distinct_values(spark, data_dir, "companies_raw", "cnpj"), C.blank_to_null)


def normalize_name_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner names with white-space runs collapsed and upper-cased."""
    return _apply(_distinct_values(spark, data_dir, "partners_raw", "nome_socio"), C.normalize_name)


def lenient_int_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal-form codes read leniently as integers."""
    return _apply(_distinct_values(spark, data_dir, "companies_raw", "natureza_juridica"), C.lenient_int)


def locale_number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share capital read from Brazilian notation; fails on text that is no number."""
    return _apply(_distinct_values(spark, data_dir, "companies_raw", "capital_social"), C.locale_number)


def strict_int_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner types read strictly as integers; fails on text that is no integer."""
    return _apply(_distinct_values(spark, data_dir, "partners_raw", "tipo_socio"), C.strict_int)


def clean_document_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner documents reduced to digits and mask asterisks."""
    return _apply(_distinct_values(spark, data_dir, "partners_raw", "documento_socio"), C.clean_document)


def digits_match_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner documents' digits tested against the two nine patterns."""
    values = _distinct_values(spark, data_dir, "partners_raw", "documento_socio")
    v = F.col("raw_value")
    return values.select(
        "raw_value",
        C.digits_only(v).alias("digits"),
        C.has_six_nines(v).alias("has_six_nines"),
        C.all_fourteen_nines(v).alias("all_fourteen_nines"),
    )


def local_load_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company load instants as São Paulo wall-clock time."""
    return _apply(_distinct_values(spark, data_dir, "companies_raw", "dataCarga"), C.local_wall_clock)


def foreign_partner_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner row with whether the partner is foreign (three-valued)."""
    rows = input_table(spark, data_dir, "partners_raw")
    return rows.select(
        "cnpj",
        "tipo_socio",
        "documento_socio",
        C.is_foreign(C.strict_int("tipo_socio"), F.col("documento_socio")).alias("is_foreign"),
    )


# Load instant and month stamped by the metadata example: 2026-01-10 12:00 UTC, month 2026-01.
EXAMPLE_LOAD_INSTANT = datetime(2026, 1, 10, 12, 0, 0, tzinfo=timezone.utc)
EXAMPLE_LOAD_MONTH = "2026-01"


def _micros(instant: datetime) -> int:
    return int(instant.timestamp()) * 1_000_000 + instant.microsecond


def load_metadata_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company row re-stamped with a given load instant and month."""
    rows = input_table(spark, data_dir, "companies_raw")
    return with_load_metadata(rows, EXAMPLE_LOAD_MONTH, _micros(EXAMPLE_LOAD_INSTANT))


def normalized_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company row cleaned and typed, stamped with this run's load time."""
    return normalize_companies(input_table(spark, data_dir, "companies_raw"), load_time=now_micros())


def normalized_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner row cleaned and typed, stamped with this run's load time."""
    return normalize_partners(input_table(spark, data_dir, "partners_raw"), load_time=now_micros())

