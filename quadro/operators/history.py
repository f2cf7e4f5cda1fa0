"""Month-by-month views of the registry history.

These answer "what did the tables look like after month M" for every M at
once, without rebuilding the state once per month.  Each key's history is
cut into intervals of months over which its metrics are constant; every
interval adds +1 to a counter at its first month and -1 after its last, and
a running sum over the (few hundred at most) distinct months gives each
month's totals.  All per-key work is a hash aggregate or a window bounded by
the number of months a key appears in, so no key, however hot, is gathered
into one task beyond that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import cleaning as C
from quadro.operators.state import COMPANIES, RAW_LOAD_TIME, cleaned_rows
from quadro.operators.upsert import dedup_by_key
from quadro.schemas import LOAD_MONTH

COMPANY_BUSINESS = ["razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social", "cod_porte"]


def _month_pick_order(columns: list[str]) -> list[Column]:
    return [F.col(RAW_LOAD_TIME).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in columns]


def company_month_rows(raw_companies: DataFrame, strict: bool = True) -> DataFrame:
    """Per (cnpj, month) the cleaned row the current state keeps for that month."""
    rows = cleaned_rows(raw_companies, COMPANIES, strict)
    return dedup_by_key(rows, ["cnpj", LOAD_MONTH], _month_pick_order(COMPANY_BUSINESS)).drop(RAW_LOAD_TIME)


def partner_milestones(partner_keys_with_month: DataFrame) -> DataFrame:
    """Per company: the months its first and second distinct documents and its first foreign partner arrived.

    Input rows carry cleaned ``cnpj, tipo_socio, documento_socio, ano_mes``.
    A document counts from the first month any row of the company holds it.
    """
    rows = partner_keys_with_month.where(F.col("cnpj").isNotNull())
    foreign = F.coalesce(C.is_foreign("tipo_socio", "documento_socio"), F.lit(False))
    first_foreign = rows.groupBy("cnpj").agg(F.min(F.when(foreign, F.col(LOAD_MONTH))).alias("foreign_from"))
    doc_first = (
        rows.where(F.col("documento_socio").isNotNull())
        .groupBy("cnpj", "documento_socio")
        .agg(F.min(LOAD_MONTH).alias("first_month"))
    )
    per_month = doc_first.groupBy("cnpj", "first_month").agg(F.count(F.lit(1)).alias("n_docs"))
    w = Window.partitionBy("cnpj").orderBy("first_month").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_month.withColumn("n_so_far", F.sum("n_docs").over(w))
    docs = cum.groupBy("cnpj").agg(
        F.min("first_month").alias("first_doc"),
        F.min(F.when(F.col("n_so_far") >= 2, F.col("first_month"))).alias("second_doc"),
    )
    return docs.join(first_foreign, "cnpj", "full")


def _interval_events(start: Column, end: Column, counter: str) -> list[Column]:
    """+1 at ``start`` and -1 at ``end`` (when ``end`` is set), for a non-empty interval."""
    return [
        F.struct(start.alias("month"), F.lit(counter).alias("counter"), F.lit(1).alias("delta")),
        F.struct(end.alias("month"), F.lit(counter).alias("counter"), F.lit(-1).alias("delta")),
    ]


def target_trend_by_month(raw_companies: DataFrame, partner_rows: DataFrame, strict: bool = True) -> DataFrame:
    """For every month M of the company rows: the Gold table built from rows up to M, summarised.

    ``partner_rows`` are cleaned partner rows with ``ano_mes``.  Output per M:
    companies, targets, foreign-partnered and partnerless companies.
    """
    months = raw_companies.select(LOAD_MONTH).distinct()
    comp = company_month_rows(raw_companies, strict).select("cnpj", LOAD_MONTH, "cod_porte")
    w = Window.partitionBy("cnpj").orderBy(LOAD_MONTH)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    segs = comp.withColumns({"seg_end": F.lead(LOAD_MONTH).over(w), "first_seen": F.min(LOAD_MONTH).over(whole)})
    segs = segs.join(partner_milestones(partner_rows), "cnpj", "left")

    s, e, m1 = F.col(LOAD_MONTH), F.col("seg_end"), F.col("first_seen")
    d1, d2, f1 = F.col("first_doc"), F.col("second_doc"), F.col("foreign_from")
    is_first = s == m1

    # companies: from the first month on
    company_ev = [F.when(is_first, F.struct(m1.alias("month"), F.lit("n_companies").alias("counter"), F.lit(1).alias("delta")))]
    # partnerless: [first month, first document)
    pl_end = F.when(d1.isNotNull() & (d1 > m1), d1)
    pl_active = is_first & (d1.isNull() | (d1 > m1))
    partnerless_ev = [F.when(pl_active, ev) for ev in _interval_events(m1, pl_end, "n_partnerless")]
    # foreign: from max(first month, first foreign partner) on
    foreign_ev = [
        F.when(is_first & f1.isNotNull(), F.struct(F.greatest(m1, f1).alias("month"), F.lit("n_foreign").alias("counter"), F.lit(1).alias("delta")))
    ]
    # targets: the part of each '03' segment from the second document on
    t_start = F.greatest(s, d2)
    t_active = (F.col("cod_porte") == F.lit(C.TARGET_SIZE_CODE)) & d2.isNotNull() & (e.isNull() | (t_start < e))
    target_ev = [F.when(t_active, ev) for ev in _interval_events(t_start, e, "n_targets")]

    events = (
        segs.select(F.explode(F.array(*company_ev, *partnerless_ev, *foreign_ev, *target_ev)).alias("ev"))
        .where(F.col("ev").isNotNull() & F.col("ev.month").isNotNull())
        .select("ev.*")
    )
    counters = ["n_companies", "n_targets", "n_foreign", "n_partnerless"]
    deltas = events.groupBy("month").pivot("counter", counters).agg(F.sum("delta"))
    all_months = deltas.select("month").union(months.select(F.col(LOAD_MONTH).alias("month"))).distinct()
    filled = all_months.join(deltas, "month", "left").fillna(0, subset=counters)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select(
        "month", *[F.sum(F.col(c)).over(running).cast("bigint").alias(c) for c in counters]
    )
    return (
        totals.join(months, totals["month"] == months[LOAD_MONTH])
        .select(F.col(LOAD_MONTH), *counters)
    )


def monthly_change_summary(raw_companies: DataFrame, strict: bool = True) -> DataFrame:
    """Per month: keys inserted, updated and left unchanged relative to the state before that month.

    A month changes a company unless all its rows there equal the row kept from
    the month before, which holds when its least and its greatest row do.
    """
    rows = cleaned_rows(raw_companies, COMPANIES, strict).where(F.col("cnpj").isNotNull())
    fields = F.struct(*COMPANY_BUSINESS)
    # The row kept from a month has the newest load time; rows without one come last, ties go to the least.
    age = F.coalesce(-F.unix_micros(RAW_LOAD_TIME), F.lit(2**63 - 1))
    months = rows.groupBy("cnpj", LOAD_MONTH).agg(
        F.min(fields).alias("least"),
        F.max(fields).alias("greatest"),
        F.min(F.struct(age.alias("age"), fields.alias("fields"))).getField("fields").alias("kept"),
    )
    before = F.lag("kept").over(Window.partitionBy("cnpj").orderBy(LOAD_MONTH))
    compared = months.select(LOAD_MONTH, "least", "greatest", before.alias("before"))
    inserted = F.col("before").isNull()
    same = F.col("least").eqNullSafe(F.col("before")) & F.col("greatest").eqNullSafe(F.col("before"))
    return compared.groupBy(LOAD_MONTH).agg(
        F.count_if(inserted).alias("n_inserted"),
        F.count_if(~inserted & ~same).alias("n_updated"),
        F.count_if(~inserted & same).alias("n_unchanged"),
    )


def departed_partners(partner_rows: DataFrame) -> DataFrame:
    """Partner keys last seen before their company's latest partner month; the state still holds them.

    ``partner_rows`` are cleaned partner rows with ``ano_mes``; NULL-cnpj rows are ignored.
    """
    rows = partner_rows.where(F.col("cnpj").isNotNull())
    keys = rows.groupBy("cnpj", "documento_socio", "tipo_socio").agg(F.max(LOAD_MONTH).alias("last_seen"))
    companies = rows.groupBy("cnpj").agg(F.max(LOAD_MONTH).alias("company_last_seen"))
    return (
        keys.join(companies, "cnpj")
        .where(F.col("last_seen") < F.col("company_last_seen"))
        .select("cnpj", "documento_socio", "tipo_socio", "last_seen", "company_last_seen")
    )


def field_changes(raw_companies: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Every change of one cleaned company column between consecutive months the company appears in.

    Per company and month the row the state keeps for that month is compared
    with the one of the previous month holding the company (NULL equal to
    NULL).  Output: ``cnpj, ano_mes, previous_month, old_value, new_value``.
    Companies with a NULL cleaned number are left out.  The window per
    company is bounded by the number of months it appears in.
    """
    picks = company_month_rows(raw_companies, strict).where(F.col("cnpj").isNotNull()).select("cnpj", LOAD_MONTH, column)
    w = Window.partitionBy("cnpj").orderBy(LOAD_MONTH)
    with_prev = picks.select(
        "cnpj",
        LOAD_MONTH,
        F.lag(LOAD_MONTH).over(w).alias("previous_month"),
        F.lag(column).over(w).alias("old_value"),
        F.col(column).alias("new_value"),
    )
    return with_prev.where(F.col("previous_month").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))


def partner_tenure(partner_rows: DataFrame) -> DataFrame:
    """Per partner key: the first and last month its company's files held it, and whether the
    company's newest partner file still does.

    ``partner_rows`` are cleaned partner rows with ``ano_mes``; NULL-cnpj rows are
    ignored and NULL key parts are equal.  Two map-side-combined aggregates and
    one join on ``cnpj``; a company with many partners is spread by the
    adaptive skew join.
    """
    rows = partner_rows.where(F.col("cnpj").isNotNull())
    keys = rows.groupBy("cnpj", "documento_socio", "tipo_socio").agg(
        F.min(LOAD_MONTH).alias("first_month"), F.max(LOAD_MONTH).alias("last_month")
    )
    companies = rows.groupBy("cnpj").agg(F.max(LOAD_MONTH).alias("company_last_month"))
    return keys.join(companies, "cnpj").select(
        "cnpj",
        "documento_socio",
        "tipo_socio",
        "first_month",
        "last_month",
        (F.col("last_month") == F.col("company_last_month")).alias("still_present"),
    )


def company_metric_periods(raw_companies: DataFrame, partner_rows: DataFrame, strict: bool = True) -> DataFrame:
    """Per company, the periods of months over which its Gold row stays the same.

    ``partner_rows`` are cleaned partner rows with ``ano_mes``.  A month's Gold
    counts all rows up to that month; of several size codes in a company's
    latest month the greatest counts.  ``valid_to`` is NULL for the period that
    reaches the newest month.  Only the months in which a company's rows could
    change its metrics are looked at, at most one row each.
    """
    sizes = cleaned_rows(raw_companies, COMPANIES, strict).where("cnpj IS NOT NULL").groupBy("cnpj", LOAD_MONTH)
    sizes = sizes.agg(F.struct(F.max("cod_porte").alias("code")).alias("company"))
    foreign = F.coalesce(C.is_foreign("tipo_socio", "documento_socio"), F.lit(False))
    documents = partner_rows.where("cnpj IS NOT NULL").groupBy("cnpj", "documento_socio")
    documents = documents.agg(F.min(LOAD_MONTH).alias("first_month"), F.min(F.when(foreign, F.col(LOAD_MONTH))).alias("foreign_from"))
    first = F.struct(F.col("first_month").alias(LOAD_MONTH), F.col("documento_socio").isNotNull().cast("long").alias("documents"), F.lit(False).alias("foreign"))
    foreigner = F.struct(F.col("foreign_from").alias(LOAD_MONTH), F.lit(0).cast("long").alias("documents"), F.lit(True).alias("foreign"))
    arrivals = documents.select("cnpj", F.inline(F.array(first, foreigner))).where(F.col(LOAD_MONTH).isNotNull())
    arrivals = arrivals.groupBy("cnpj", LOAD_MONTH).agg(F.sum("documents").alias("documents"), F.bool_or("foreign").alias("foreign"))

    in_order = Window.partitionBy("cnpj").orderBy(LOAD_MONTH)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = sizes.join(arrivals, ["cnpj", LOAD_MONTH], "full").select(
        "cnpj",
        LOAD_MONTH,
        F.last("company", ignorenulls=True).over(so_far).alias("company"),
        F.coalesce(F.sum("documents").over(so_far), F.lit(0)).alias("qtde_socios"),
        F.coalesce(F.bool_or("foreign").over(so_far), F.lit(False)).alias("flag_socio_estrangeiro"),
    )
    metrics = F.struct("qtde_socios", "flag_socio_estrangeiro", C.is_target(F.col("company.code"), "qtde_socios").alias("doc_alvo"))
    states = states.where("company IS NOT NULL").select("cnpj", LOAD_MONTH, metrics.alias("metrics"))
    changes = states.withColumn("before", F.lag("metrics").over(in_order)).where("NOT (before <=> metrics)")
    periods = changes.select("cnpj", F.col(LOAD_MONTH).alias("valid_from"), F.lead(LOAD_MONTH).over(in_order).alias("next_from"), "metrics")
    months = raw_companies.select(LOAD_MONTH).union(partner_rows.select(LOAD_MONTH)).distinct()
    ends = months.select(F.col(LOAD_MONTH).alias("next_from"), F.lag(LOAD_MONTH).over(Window.orderBy(LOAD_MONTH)).alias("valid_to"))
    return periods.join(ends, "next_from", "left").select("cnpj", "valid_from", "valid_to", "metrics.*")
