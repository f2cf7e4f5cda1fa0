"""Reports over the registry history: summaries, month-by-month trends, audits and ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.operators import audits, dossiers, history, influence, loops, metrics, overlap, ownership, people, similar_names, stays, teams
from quadro.operators.state import COMPANIES, PARTNERS, cleaned_rows, company_size_state, current_state, partner_keys
from quadro.plans.lake import Lake
from quadro.schemas import LOAD_MONTH
from quadro.sources.storage import input_table, partitioned_append


def _companies_raw(spark, data_dir) -> DataFrame:
    return input_table(spark, data_dir, "companies_raw")


def _partners_raw(spark, data_dir) -> DataFrame:
    return input_table(spark, data_dir, "partners_raw")


def _company_state(spark, data_dir) -> DataFrame:
    return current_state(_companies_raw(spark, data_dir), COMPANIES)


def _partner_rows_with_month(spark, data_dir) -> DataFrame:
    return cleaned_rows(_partners_raw(spark, data_dir), PARTNERS).select(
        "cnpj", "tipo_socio", "documento_socio", LOAD_MONTH
    )


def target_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current companies with size code, partner count and target flag."""
    return metrics.target_flags(company_size_state(_companies_raw(spark, data_dir)), partner_keys(_partners_raw(spark, data_dir)))


def size_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current companies per size code: with partners, targets, foreign-partnered."""
    return metrics.size_code_summary(company_size_state(_companies_raw(spark, data_dir)), partner_keys(_partners_raw(spark, data_dir)))


def capital_by_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share capital of current companies per legal-form code."""
    return metrics.capital_by_legal_form(_company_state(spark, data_dir))


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of current companies' share capital per size code."""
    return metrics.approx_capital_quantiles(_company_state(spark, data_dir))


def target_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold summarised as it would have stood after each load month."""
    return history.target_trend_by_month(_companies_raw(spark, data_dir), _partner_rows_with_month(spark, data_dir))


def company_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated periods of each company's partner metrics: when it became a target or foreign-partnered."""
    return history.company_metric_periods(_companies_raw(spark, data_dir), _partner_rows_with_month(spark, data_dir))


def monthly_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies inserted, updated and unchanged by each load month."""
    return history.monthly_change_summary(_companies_raw(spark, data_dir))


def company_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a company's cleaned legal name between consecutive months it appears in."""
    return history.field_changes(_companies_raw(spark, data_dir), "razao_social")


def capital_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a company's share capital between consecutive months it appears in."""
    return history.field_changes(_companies_raw(spark, data_dir), "capital_social")


def departed_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner keys that vanished from later files of their company but stay in the state."""
    return history.departed_partners(_partner_rows_with_month(spark, data_dir))


def partner_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each partner key entered and last appeared on its company's partner board."""
    return history.partner_tenure(_partner_rows_with_month(spark, data_dir))


def orphan_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with partners that never appear in a company file."""
    return audits.orphan_partners(_companies_raw(spark, data_dir), _partners_raw(spark, data_dir))


def top_partner_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 corporate partner documents present in the most companies."""
    return audits.top_partner_documents(_partners_raw(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and company column: rows, NULLs, blanks and values lost in cleaning."""
    return audits.data_quality_profile(_companies_raw(spark, data_dir))


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: load runs and repeated company rows."""
    return audits.duplicate_load_audit(_companies_raw(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the loadable company rows to a lake's Bronze, write the others with their reason and return these."""
    lake = Lake(S.new_run_dir(spark, "quarantine"))
    loadable, quarantined = audits.split_quarantine(_companies_raw(spark, data_dir))
    quarantined.write.mode("errorifexists").parquet(lake.quarantine("companies"))
    partitioned_append(loadable, lake.bronze("companies"))
    return spark.read.parquet(lake.quarantine("companies"))


def _edges(spark, data_dir) -> DataFrame:
    return ownership.ownership_edges(partner_keys(_partners_raw(spark, data_dir)))


def corporate_ownership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every direct or indirect corporate owner of every company, with the shortest chain length."""
    work = S.new_run_dir(spark, "ownership-closure")
    return ownership.ownership_closure(spark, _edges(spark, data_dir), work)


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people and other final partners behind every company, directly or through corporate partners."""
    work = S.new_run_dir(spark, "ultimate-owners")
    return ownership.ultimate_owners(spark, cleaned_rows(_partners_raw(spark, data_dir), PARTNERS), work)


def circular_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that own each other in a loop, directly or through others, by each company's latest partner file."""
    rows = ownership.latest_partner_rows(cleaned_rows(_partners_raw(spark, data_dir), PARTNERS))
    return loops.ownership_loops(spark, ownership.ownership_edges(rows), S.new_run_dir(spark, "ownership-loops"))


def influential_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every owner weighed by all companies that stand below it, directly or through chains."""
    return influence.influential_owners(spark, cleaned_rows(_partners_raw(spark, data_dir), PARTNERS), S.new_run_dir(spark, "influential-owners"))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of almost equal company names: likely re-registrations of one business."""
    names = similar_names.latest_names(_companies_raw(spark, data_dir))
    return similar_names.similar_names(spark, names, S.new_run_dir(spark, "similar-names"))


def partner_entry_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's name, capital and size as they were when a new partner joined."""
    return stays.partner_entry_context(cleaned_rows(_companies_raw(spark, data_dir), COMPANIES), _partner_rows_with_month(spark, data_dir))


def partner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long partners stay: the share still there after each number of months."""
    return stays.partner_retention(_partner_rows_with_month(spark, data_dir))


def month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated companies that any two load months share, and that they hold together."""
    return overlap.month_overlap(_companies_raw(spark, data_dir))


def person_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """All companies that each person has been a partner of."""
    return people.person_portfolios(_partners_raw(spark, data_dir))


def partner_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of people who run two or more companies together."""
    members = people.people_of_companies(_partners_raw(spark, data_dir))
    named = members.select(F.concat_ws(" ", "nome", "doc_digits").alias("person"), "cnpj").distinct()
    return teams.common_teams(spark, named, S.new_run_dir(spark, "partner-teams"))


def target_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target company as one record with its name, capital and all its partners."""
    return dossiers.target_dossiers(cleaned_rows(_companies_raw(spark, data_dir), COMPANIES), cleaned_rows(_partners_raw(spark, data_dir), PARTNERS))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic groups: companies connected by corporate ownership, labelled by their smallest number."""
    work = S.new_run_dir(spark, "company-groups")
    return ownership.company_groups(spark, _edges(spark, data_dir), work)


def economic_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic groups with their size, current companies, targets and foreign-partnered members."""
    work = S.new_run_dir(spark, "group-summary")
    groups = ownership.company_groups(spark, _edges(spark, data_dir), work)
    gold = metrics.company_partner_metrics(company_size_state(_companies_raw(spark, data_dir)), partner_keys(_partners_raw(spark, data_dir)))
    return ownership.group_summary(groups, gold)
