"""Per-company partner metrics (the Gold table) and summaries over them.

Gold answers one question per company: how many distinct partner documents
it has, whether any partner is foreign, and whether it is a target (size code
'03' with more than one partner).

Plan shape: partners are first reduced to distinct ``(cnpj, document)``
pairs, which shuffles on both columns so that a company holding a large share
of all partner rows spreads over many tasks; the second aggregate by ``cnpj``
then only sees one row per pair, already combined map-side.  Its output is
hash-partitioned by ``cnpj``, so the left join to companies shuffles only the
company side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions import cleaning as C
from quadro.schemas import GOLD_COLUMNS


def partner_document_flags(partners: DataFrame) -> DataFrame:
    """Distinct ``(cnpj, documento_socio)`` pairs of cleaned partners, with whether any row of the pair is foreign."""
    foreign = F.coalesce(C.is_foreign("tipo_socio", "documento_socio"), F.lit(False))
    return partners.groupBy("cnpj", "documento_socio").agg(F.bool_or(foreign).alias("any_foreign"))


def partner_metrics(partners: DataFrame) -> DataFrame:
    """Per cleaned ``cnpj`` (NULL is one group): distinct non-NULL documents and any foreign partner."""
    pairs = partner_document_flags(partners)
    return pairs.groupBy("cnpj").agg(
        F.count("documento_socio").alias("qtde_socios"),
        F.bool_or("any_foreign").alias("flag_socio_estrangeiro"),
    )


def company_partner_metrics(companies: DataFrame, partners: DataFrame, with_size_code: bool = False) -> DataFrame:
    """The Gold rows: one per current company row, NULL ``cnpj`` included.

    ``companies`` and ``partners`` are current-state (Silver) rows.  Partners of
    companies that are absent are ignored, and a NULL ``cnpj`` matches nothing.
    """
    metrics = partner_metrics(partners.select("cnpj", "tipo_socio", "documento_socio"))
    joined = (
        companies.select("cnpj", "cod_porte")
        .join(metrics, "cnpj", "left")
        .withColumns(
            {
                "qtde_socios": F.coalesce(F.col("qtde_socios"), F.lit(0).cast("bigint")),
                "flag_socio_estrangeiro": F.coalesce(F.col("flag_socio_estrangeiro"), F.lit(False)),
            }
        )
        .withColumn("doc_alvo", C.is_target("cod_porte", "qtde_socios"))
    )
    cols = GOLD_COLUMNS + (["cod_porte"] if with_size_code else [])
    return joined.select(*cols)


def target_flags(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Each current company's size code, partner count and target flag."""
    gold = company_partner_metrics(companies, partners, with_size_code=True)
    return gold.select("cnpj", "cod_porte", "qtde_socios", "doc_alvo")


def size_code_summary(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Per size code (NULL included): companies, those with partners, targets, foreign-partnered."""
    gold = company_partner_metrics(companies, partners, with_size_code=True)
    return gold.groupBy("cod_porte").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count_if(F.col("qtde_socios") > 0).alias("n_with_partners"),
        F.count_if(F.coalesce(F.col("doc_alvo"), F.lit(False))).alias("n_targets"),
        F.count_if(F.col("flag_socio_estrangeiro")).alias("n_foreign"),
    )


def capital_by_legal_form(companies: DataFrame) -> DataFrame:
    """Share capital per legal-form code (NULL included)."""
    return companies.groupBy("natureza_juridica").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count("capital_social").alias("n_with_capital"),
        F.sum("capital_social").alias("total_capital"),
        F.avg("capital_social").alias("avg_capital"),
        F.max("capital_social").alias("max_capital"),
    )


def approx_capital_quantiles(companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of share capital per size code from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so no group is ever gathered whole.  The rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("capital_social", [0.25, 0.5, 0.75], accuracy)
    return (
        companies.groupBy("cod_porte")
        .agg(q.alias("q"))
        .select(
            "cod_porte",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def estimated_partner_counts(partners: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per ``cnpj``: an estimate of its distinct non-NULL documents, as ``est_socios``.

    One aggregate builds a HyperLogLog sketch per company, combined map-side,
    so a hot company's rows never have to meet in one task.  Small companies
    come out exact; the relative error of large ones is about
    ``1.04 / sqrt(2 ** log_buckets)``.  Documents are hashed first, as a sketch
    ignores empty strings, which count here.
    """
    document = F.when(F.col("documento_socio").isNotNull(), F.xxhash64("documento_socio"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(document, F.lit(log_buckets)))
    return partners.groupBy("cnpj").agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias("est_socios"))
