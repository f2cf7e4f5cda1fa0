"""Owners weighed by everything that stands below them in the ownership network."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators.ownership import _materialize, corporate_owner, latest_partner_rows

#: The share of a company's own worth and weight that its owners get together.
PASSED_ON = 0.85
#: Steps planned as one job; each costs one shuffle of the companies' weights.
STEPS_PER_ROUND = 8


def _company_weights(spark: SparkSession, links: DataFrame, tolerance: float, work_dir: str) -> DataFrame:
    """Weights of companies that own others and are owned themselves: ``(cnpj, weight)``.

    ``links`` holds ``(cnpj, owner_cnpj, share)``.  Step k adds what comes from
    k levels below.  What a step adds in all is at most ``PASSED_ON`` times the
    step before, so the rest of the endless sum is known; the loop ends when
    it is below ``tolerance``.  Without ownership loops it ends at the top of
    the longest chain.  Companies that nothing more reaches drop out after each
    round, so later rounds only hold those above a loop.
    """
    companies = links.select("cnpj").union(links.select("owner_cnpj")).distinct()
    links = _materialize(links, f"{work_dir}/moves/round=0")
    state = companies.select("cnpj", F.lit(1.0).alias("added"))
    for round_no in count(1):
        # A row to itself carries a company's weight over to the next step.
        stays = state.select("cnpj", F.col("cnpj").alias("owner_cnpj"), F.lit(None).cast("double").alias("share"))
        moves = _materialize(links.join(state.select("cnpj"), "cnpj", "left_semi").select("cnpj", "owner_cnpj", "share").union(stays), f"{work_dir}/moves/round={round_no}")
        links = moves.where("share IS NOT NULL")
        state = state.withColumn("weight", F.lit(0.0))
        for _ in range(STEPS_PER_ROUND):
            given = state.join(moves, "cnpj").select(
                F.col("owner_cnpj").alias("cnpj"), F.when(F.col("share").isNull(), F.col("weight")).otherwise(0.0).alias("weight"), (F.coalesce("share", F.lit(0.0)) * F.col("added")).alias("added")
            )
            state = given.groupBy("cnpj").agg((F.sum("weight") + F.sum("added")).alias("weight"), F.sum("added").alias("added"))
        state = _materialize(state, f"{work_dir}/weights/round={round_no}")
        added = state.agg(F.sum("added")).first()[0] or 0.0
        if added * PASSED_ON / (1 - PASSED_ON) <= tolerance:
            return spark.read.parquet(f"{work_dir}/weights").groupBy("cnpj").agg(F.sum("weight").alias("weight"))
        state = state.where("added > 0").select("cnpj", "added")


def influential_owners(spark: SparkSession, partner_rows: DataFrame, work_dir: str, tolerance: float = 1e-10) -> DataFrame:
    """One row per owner with its weight: ``(owner_cnpj, documento_socio, nome_socio, weight)``.

    ``partner_rows`` are cleaned partner rows with ``ano_mes``; of each company
    only those of its latest month count.  A company with n owners gives each
    of them ``PASSED_ON * (1 + its own weight) / n``.  A partner whose document
    names a company is that company; any other is known by document and name.
    Weights are exact up to ``tolerance``.
    """
    owner = corporate_owner("documento_socio")
    final = owner.isNull()
    owners = latest_partner_rows(partner_rows).select(
        "cnpj", owner.alias("owner_cnpj"), F.when(final, F.col("documento_socio")).alias("documento_socio"), F.when(final, F.col("nome_socio")).alias("nome_socio")
    )
    owners = _materialize(owners.distinct(), f"{work_dir}/owners")
    shares = owners.groupBy("cnpj").agg((PASSED_ON / F.count(F.lit(1))).alias("share"))
    owned = shares.select(F.col("cnpj").alias("owner_cnpj"))
    links = owners.where("owner_cnpj IS NOT NULL").join(owned, "owner_cnpj", "left_semi").join(shares, "cnpj").select("cnpj", "owner_cnpj", "share")
    weights = _company_weights(spark, _materialize(links, f"{work_dir}/links"), tolerance, work_dir)
    gifts = shares.join(weights, "cnpj", "left").select("cnpj", (F.col("share") * (1 + F.coalesce("weight", F.lit(0.0)))).alias("gift"))
    return owners.join(gifts, "cnpj").groupBy("owner_cnpj", "documento_socio", "nome_socio").agg(F.sum("gift").alias("weight"))
