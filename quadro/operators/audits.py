"""Checks on the raw history: quality, repeated loads, orphans, bad rows and top corporate partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import cleaning as C
from quadro.schemas import COMPANY_COLUMNS, LOAD_MONTH, LOAD_TIME

# What each company column loses in cleaning: the blank codes that become NULL,
# or the code text that spells no integer.
_LOST_BY_COLUMN = {
    "cnpj": lambda c: C.trim_spaces(c) == F.lit(""),
    "razao_social": lambda c: F.lit(False),
    "natureza_juridica": lambda c: C.lenient_int(c).isNull(),
    "qualificacao_responsavel": lambda c: C.lenient_int(c).isNull(),
    "capital_social": lambda c: F.lit(False),
    "cod_porte": lambda c: C.trim_spaces(c) == F.lit(""),
}


def data_quality_profile(raw_companies: DataFrame) -> DataFrame:
    """Per load month and company column: rows, NULLs, blanks and values that cleaning turns into NULL."""
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).isNull().alias("is_null"),
                (F.col(name).isNotNull() & (C.trim_spaces(name) == F.lit(""))).alias("is_blank"),
                (F.col(name).isNotNull() & _LOST_BY_COLUMN[name](F.col(name))).alias("is_lost"),
            )
            for name in COMPANY_COLUMNS
        ]
    )
    exploded = raw_companies.select(LOAD_MONTH, F.explode(cells).alias("c")).select(LOAD_MONTH, "c.*")
    return exploded.groupBy(LOAD_MONTH, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_null").alias("n_null"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_if("is_lost").alias("n_lost"),
    )


def duplicate_load_audit(raw_companies: DataFrame) -> DataFrame:
    """Per month: load runs, rows, distinct business rows (NULL equal to NULL) and repeated rows."""
    per_row = raw_companies.groupBy(LOAD_MONTH, *COMPANY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    rows = per_row.groupBy(LOAD_MONTH).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    runs = raw_companies.groupBy(LOAD_MONTH).agg(F.count_distinct(LOAD_TIME).alias("n_runs"))
    return rows.join(runs, LOAD_MONTH).select(
        LOAD_MONTH, "n_runs", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")
    )


def orphan_partners(raw_companies: DataFrame, raw_partners: DataFrame) -> DataFrame:
    """Companies with partner rows that no company file ever held.

    Partner rows are aggregated per company before the anti join, so the join
    sees one row per company however many partner rows it has.
    """
    partners = raw_partners.select(
        C.blank_to_null("cnpj").alias("cnpj"),
        C.clean_document("documento_socio").alias("doc"),
        F.col(LOAD_MONTH),
    ).where(F.col("cnpj").isNotNull())
    per_company = partners.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("doc").alias("n_documents"),
        F.min(LOAD_MONTH).alias("first_month"),
        F.max(LOAD_MONTH).alias("last_month"),
    )
    known = raw_companies.select(C.blank_to_null("cnpj").alias("cnpj")).where(F.col("cnpj").isNotNull()).distinct()
    return per_company.join(known, "cnpj", "left_anti")


QUARANTINE_REASONS = ["missing_key", "bad_key", "bad_capital"]


def quarantine_reason(raw_companies: DataFrame) -> DataFrame:
    """Raw company rows with the first reason that keeps them out of the load, or NULL when loadable."""
    key = C.blank_to_null("cnpj")
    reason = (
        F.when(key.isNull(), F.lit("missing_key"))
        .when(~key.rlike(r"^[0-9]{8}\z"), F.lit("bad_key"))
        .when(F.col("capital_social").isNotNull() & ~C.is_decimal_amount("capital_social"), F.lit("bad_capital"))
    )
    return raw_companies.withColumn("reason", reason)


def split_quarantine(raw_companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows unchanged, quarantined rows with their reason); together each input row once."""
    tagged = quarantine_reason(raw_companies)
    loadable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return loadable, quarantined


def top_partner_documents(raw_partners: DataFrame, n: int = 100) -> DataFrame:
    """Corporate partner documents held in the most distinct companies: the top ``n``.

    Distinct ``(document, company)`` pairs are counted per document with
    map-side combining; the ranking keeps a running top ``n`` per task, so no
    task ever sorts all documents.
    """
    rows = raw_partners.select(
        C.digits_only("documento_socio").alias("documento_socio"),
        C.blank_to_null("cnpj").alias("cnpj"),
    ).where(
        F.col("cnpj").isNotNull()
        & (F.length("documento_socio") == 14)
        & (F.col("documento_socio") != F.lit(C.FOURTEEN_NINES))
    )
    counts = rows.groupBy("documento_socio").agg(F.count_distinct("cnpj").alias("n_companies"))
    top = counts.orderBy(F.col("n_companies").desc(), F.col("documento_socio").asc()).limit(n)
    w = Window.orderBy(F.col("n_companies").desc(), F.col("documento_socio").asc())
    return top.withColumn("rank_no", F.row_number().over(w))
