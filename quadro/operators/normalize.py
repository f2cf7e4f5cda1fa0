"""Row-level cleaning of raw company and partner rows for the Silver layer.

Each normalizer is one ``select`` of built-in expressions: it keeps every row
(no filter, no shuffle) and types the columns the way the current-state
tables store them.  The load stamps come from the run, never from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions import cleaning as C
from quadro.schemas import LOAD_MONTH, LOAD_TIME


def load_time_column(load_time: Column | int | None) -> Column:
    """The run's load instant: a column, epoch microseconds, or the query's current time."""
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, int):
        return C.load_time_literal(load_time)
    return load_time


def with_load_metadata(df: DataFrame, ano_mes: str | None = None, load_time: Column | int | None = None) -> DataFrame:
    """Add or replace ``dataCarga`` with the run's instant and ``ano_mes`` with the run's month.

    When ``ano_mes`` is None the rows keep the month they carry.
    """
    cols = {LOAD_TIME: load_time_column(load_time)}
    if ano_mes is not None:
        cols[LOAD_MONTH] = F.lit(ano_mes)
    elif LOAD_MONTH not in df.columns:
        cols[LOAD_MONTH] = F.lit(None).cast("string")
    out = df.withColumns(cols)
    rest = [c for c in out.columns if c not in (LOAD_TIME, LOAD_MONTH)]
    return out.select(*rest, LOAD_TIME, LOAD_MONTH)


def company_cleaning(strict: bool = True) -> list[Column]:
    """Cleaned and typed company columns, in table order."""
    return [
        C.blank_to_null("cnpj").alias("cnpj"),
        C.normalize_name("razao_social").alias("razao_social"),
        C.lenient_int("natureza_juridica").alias("natureza_juridica"),
        C.lenient_int("qualificacao_responsavel").alias("qualificacao_responsavel"),
        C.locale_number("capital_social", strict=strict).alias("capital_social"),
        C.blank_to_null("cod_porte").alias("cod_porte"),
    ]


def partner_cleaning(strict: bool = True) -> list[Column]:
    """Cleaned and typed partner columns, in table order."""
    return [
        C.blank_to_null("cnpj").alias("cnpj"),
        C.strict_int("tipo_socio", strict=strict).alias("tipo_socio"),
        C.normalize_name("nome_socio").alias("nome_socio"),
        C.clean_document("documento_socio").alias("documento_socio"),
        F.col("codigo_qualificacao_socio"),
    ]


def _normalize(df: DataFrame, cleaned: list[Column], ano_mes, load_time) -> DataFrame:
    month = F.col(LOAD_MONTH) if LOAD_MONTH in df.columns else F.lit(None).cast("string")
    out = df.select(*cleaned, month.alias(LOAD_MONTH))
    return with_load_metadata(out, ano_mes, load_time)


def normalize_companies(df: DataFrame, ano_mes: str | None = None, load_time=None, strict: bool = True) -> DataFrame:
    """Clean raw company rows without dropping any; ``capital_social`` that cannot be read fails in strict mode."""
    return _normalize(df, company_cleaning(strict), ano_mes, load_time)


def normalize_partners(df: DataFrame, ano_mes: str | None = None, load_time=None, strict: bool = True) -> DataFrame:
    """Clean raw partner rows without dropping any; a ``tipo_socio`` that is no integer fails in strict mode."""
    return _normalize(df, partner_cleaning(strict), ano_mes, load_time)
