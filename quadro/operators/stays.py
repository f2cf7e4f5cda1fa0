"""When partners join a company, what it looked like then, and how long they stay.

A partner is a distinct (company, document, type).  What is known per company
(its months, and its state in each) is held in one row per company, bounded by
the number of load months.  Partners are joined to that row, so a company
with very many partners is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.schemas import LOAD_MONTH, PARTNER_KEY

COMPANY_CONTEXT = ["razao_social", "capital_social", "cod_porte"]


def _new_partners(partner_rows: DataFrame) -> DataFrame:
    """Partners who joined after their company's first month, with ``entered``, ``last_seen`` and the company's ``months``.

    Partners of the first month may have joined earlier, so they are left out.
    """
    rows = partner_rows.where("cnpj IS NOT NULL")
    months = rows.groupBy("cnpj").agg(F.sort_array(F.collect_set(LOAD_MONTH)).alias("months"))
    partners = rows.groupBy(*PARTNER_KEY).agg(F.min(LOAD_MONTH).alias("entered"), F.max(LOAD_MONTH).alias("last_seen"))
    return partners.join(months, "cnpj").where(F.col("entered") > F.col("months")[0])


def partner_entry_context(company_rows: DataFrame, partner_rows: DataFrame) -> DataFrame:
    """Per new partner: the company's newest known name, capital and size up to the month of entry.

    Both inputs are cleaned rows with ``ano_mes``.  If a month holds differing
    rows of a company, the greatest counts.  Without a company row up to then,
    ``company_month`` and what follows are NULL.
    """
    partners = _new_partners(partner_rows)
    state = F.max(F.struct(*COMPANY_CONTEXT)).alias("state")
    monthly = company_rows.where("cnpj IS NOT NULL").groupBy("cnpj", F.col(LOAD_MONTH).alias("company_month")).agg(state)
    history = monthly.groupBy("cnpj").agg(F.sort_array(F.collect_list(F.struct("company_month", "state"))).alias("history"))
    known = F.filter("history", lambda month: month["company_month"] <= F.col("entered"))
    context = partners.join(history, "cnpj", "left").withColumn("known", F.try_element_at(known, F.lit(-1)))
    return context.select(*PARTNER_KEY, "entered", "known.company_month", *[f"known.state.{name}" for name in COMPANY_CONTEXT])


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def partner_retention(partner_rows: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of how long partners stay: ``(months, at_risk, ended, survival)``.

    A stay ends in the first month in which the company's file no longer holds
    the partner for good.  Stays that still run count as at risk for as long
    as they were seen.  The windows at the end run over one row per length of stay.
    """
    partners = _new_partners(partner_rows)
    later = F.filter("months", lambda month: month > F.col("last_seen"))
    left = F.try_element_at(later, F.lit(1))
    months = _month_number(F.coalesce(left, "last_seen")) - _month_number(F.col("entered"))
    lengths = partners.select(months.alias("months"), left.isNotNull().alias("left")).groupBy("months").agg(F.count(F.lit(1)).alias("stays"), F.count_if("left").alias("ended"))
    at_least = Window.orderBy(F.desc("months"))
    so_far = Window.orderBy("months")
    at_risk = lengths.select("months", F.sum("stays").over(at_least).alias("at_risk"), "ended").where("ended > 0")
    return at_risk.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
