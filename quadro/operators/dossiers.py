"""Target companies as complete records, each with all its partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.operators.metrics import company_partner_metrics
from quadro.operators.state import COMPANIES, PARTNERS, greatest_latest_rows
from quadro.schemas import LOAD_MONTH

#: A partner's fields, the ones that order a company's partners first.
PARTNER_FIELDS = ["documento_socio", "tipo_socio", "nome_socio", "codigo_qualificacao_socio"]


def target_dossiers(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """One record per target company: name, legal form, capital, partner counts and every partner.

    ``companies`` and ``partners`` are cleaned rows of all months.  Where a
    key's latest month holds differing rows, the greatest counts.  Partners who
    left stay listed, with the last month whose file held them.  Only the
    partners of targets are gathered into lists.
    """
    companies, partners = greatest_latest_rows(companies, COMPANIES), greatest_latest_rows(partners, PARTNERS)
    metrics = company_partner_metrics(companies, partners).where("doc_alvo AND cnpj IS NOT NULL")
    targets = companies.select("cnpj", "razao_social", "natureza_juridica", "capital_social").join(metrics, "cnpj")
    partner = F.struct(*PARTNER_FIELDS, F.col(LOAD_MONTH).alias("last_month"))
    boards = partners.join(targets.select("cnpj"), "cnpj", "left_semi").groupBy("cnpj").agg(F.sort_array(F.collect_list(partner)).alias("partners"))
    return targets.join(boards, "cnpj").select(
        "cnpj", "razao_social", "natureza_juridica", "capital_social", "qtde_socios", "flag_socio_estrangeiro", "partners"
    )
