"""Current-state (Silver) rows and their history.

An entity (companies or partners) is described as data: its cleaning
expressions and its key.  The current state of an entity is, per key, the row
of the greatest load month holding the key; NULL keys are one key.  When
that month holds several differing rows for the key, a fixed total order
picks one: the newest raw load time first, then the cleaned columns
ascending.  That order is applied before the load stamps are replaced, so the
month-by-month upsert and the one-pass rebuild keep the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.operators.normalize import company_cleaning, load_time_column, partner_cleaning
from quadro.operators.upsert import dedup_by_key
from quadro.schemas import (
    COMPANY_COLUMNS,
    COMPANY_KEY,
    LOAD_MONTH,
    LOAD_TIME,
    PARTNER_COLUMNS,
    PARTNER_KEY,
)

RAW_LOAD_TIME = "__raw_load_time"


@dataclass(frozen=True)
class Entity:
    """What the layers need to know about one registry entity."""

    name: str
    columns: list[str]
    key: list[str]
    cleaning: Callable[[bool], list[Column]]
    #: The column whose values must be readable; strict cleaning fails on others.
    strict_column: str


COMPANIES = Entity("companies", COMPANY_COLUMNS, COMPANY_KEY, company_cleaning, "capital_social")
PARTNERS = Entity("partners", PARTNER_COLUMNS, PARTNER_KEY, partner_cleaning, "tipo_socio")


def cleaned_rows(raw: DataFrame, entity: Entity, strict: bool = True) -> DataFrame:
    """Raw rows cleaned and typed, keeping their month and, aside, their raw load time."""
    raw_time = F.col(LOAD_TIME) if LOAD_TIME in raw.columns else F.lit(None).cast("timestamp")
    return raw.select(*entity.cleaning(strict), F.col(LOAD_MONTH), raw_time.alias(RAW_LOAD_TIME))


def unreadable_value(raw: DataFrame, entity: Entity) -> str | None:
    """A raw value that strict cleaning would fail on, or None if there is none."""
    parsed = dict(zip(entity.columns, entity.cleaning(False), strict=True))[entity.strict_column]
    values = raw.select(F.col(entity.strict_column).alias("raw"), parsed.alias("parsed"))
    found = values.where("raw IS NOT NULL AND parsed IS NULL").first()
    return found["raw"] if found else None


def _state_order(entity: Entity) -> list[Column]:
    rest = [c for c in entity.columns if c not in entity.key]
    return (
        [F.col(LOAD_MONTH).desc_nulls_last(), F.col(RAW_LOAD_TIME).desc_nulls_last()]
        + [F.col(c).asc_nulls_first() for c in rest]
    )


def latest_rows(cleaned: DataFrame, entity: Entity) -> DataFrame:
    """One cleaned row per key from the greatest month holding it (still carrying the raw load time)."""
    return dedup_by_key(cleaned, entity.key, _state_order(entity))


def greatest_latest_rows(cleaned: DataFrame, entity: Entity) -> DataFrame:
    """One cleaned row per key from the greatest month holding it; of differing rows the greatest, whenever each was loaded."""
    order = [F.col(c).desc_nulls_last() for c in (LOAD_MONTH, *entity.columns)]
    return dedup_by_key(cleaned, entity.key, order)


def stamp(rows: DataFrame, entity: Entity, load_time=None) -> DataFrame:
    """Replace the raw load time by the writing run's instant, in table column order."""
    return rows.select(
        *entity.columns, load_time_column(load_time).alias(LOAD_TIME), F.col(LOAD_MONTH)
    )


def current_state(raw: DataFrame, entity: Entity, load_time=None, strict: bool = True) -> DataFrame:
    """The current-state table rebuilt from the whole raw history in one pass."""
    return stamp(latest_rows(cleaned_rows(raw, entity, strict), entity), entity, load_time)


def state_as_of(raw: DataFrame, entity: Entity, month: str, strict: bool = True) -> DataFrame:
    """The current state as it stood after ``month``: later months have no effect.

    The month filter reaches the scan, so a table partitioned by month only
    reads the months up to ``month``.
    """
    rows = cleaned_rows(raw.where(F.col(LOAD_MONTH) <= F.lit(month)), entity, strict)
    return latest_rows(rows, entity).select(*entity.columns, LOAD_MONTH)


def company_size_state(raw_companies: DataFrame, strict: bool = True) -> DataFrame:
    """``(cnpj, cod_porte)`` of the current company state: what the Gold table needs of companies."""
    return latest_rows(cleaned_rows(raw_companies, COMPANIES, strict), COMPANIES).select("cnpj", "cod_porte")


def partner_keys(raw_partners: DataFrame, strict: bool = True) -> DataFrame:
    """Cleaned partner rows reduced to the key columns.

    The partner state never deletes a key and the key holds the columns the
    metrics read (company, type, document), so metrics over these rows equal
    metrics over the stored partner state.
    """
    return cleaned_rows(raw_partners, PARTNERS, strict).select("cnpj", "tipo_socio", "documento_socio")
