"""The layers end to end on a hand-written month, and the Silver fold against the one-pass rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quadro import session as S
from quadro.operators.state import COMPANIES, PARTNERS
from quadro.plans.lake import Lake
from quadro.plans.states import fold_history, rebuild_silver
from quadro.sources import storage

ROOT = "https://h.example/open-data/companies/"
T0 = dt.datetime(2025, 10, 1)

# Invented company and partner lines; every name and number is made up for the test.
COMPANIES_FILE = (
    '"00000001";"alfa  ltda";"2062";"49";"1.000,50";"03";"extra field"\n'
    '"00000002";"beta me";"2135";"50";"0,00";"03"\n'
    '"00000003";"gama sa";"206-2";"10";"5,00";"05"\n'
    '"00000004";"delta";"2062";"49";"1,00";""\n'
    '"00000005";"épsilon";"2062";"49";"1,00";"03"\n'
    '"00000006";"zeta";"2062";"49";"1,00"\n'
    '"  ";"sem chave";"2062";"49";"1,00";"03"\n'
)
PARTNERS_FILE = (
    '"00000001";"2";"ana";"***111111**";"49"\n'
    '"00000001";"2";"ana";"***111111**";"49"\n'
    '"00000001";"2";"bob";"***999999**";"22"\n'
    '"00000002";"1";"holding";"11.222.333/0001-44";"22"\n'
    '"00000002";"2";"same document, other type";"11222333000144";"22"\n'
    '"00000002";"2";"no document";"";"22"\n'
    '"00000003";"3";"abroad";"99999999999999";"37"\n'
    '"00000003";"2";"cid";"n/d";"22"\n'
    '"00000004";"2";"dan";"***222222**";"49"\n'
    '"00000004";"3";"eva";"***999999**";"37"\n'
    '"00000099";"2";"orphan";"***333333**";"49"\n'
)
EXPECTED_GOLD = {
    "00000001": (2, True, True),
    "00000002": (1, False, False),
    "00000003": (2, True, False),
    "00000004": (2, False, None),
    "00000005": (0, False, False),
    "00000006": (0, False, False),
    None: (0, False, False),
}


def request(spark, rid, month, emp, soc):
    return spark.createDataFrame([(rid, month, emp, soc, T0)], "request_id bigint, ano_mes string, empresas_id int, socios_id int, requested_at timestamp")


def gold_dict(df):
    return {r.cnpj: (r.qtde_socios, r.flag_socio_estrangeiro, r.doc_alvo) for r in df.collect()}


def _without_load_time(df):
    return sorted((tuple(r) for r in df.drop("dataCarga").collect()), key=repr)


def test_fold_equals_rebuild_and_rerun_adds_nothing(spark, sf001):
    from quadro.sources.storage import input_table

    raw_c = input_table(spark, sf001, "companies_raw")
    raw_p = input_table(spark, sf001, "partners_raw")
    lake = Lake(S.new_run_dir(spark, "test-fold"))
    fold_history(spark, raw_c, COMPANIES, lake.silver("companies"), batches=4)
    fold_history(spark, raw_p, PARTNERS, lake.silver("partners"), batches=2)
    rebuilt = Lake(S.new_run_dir(spark, "test-rebuild"))
    rebuild_silver(spark, rebuilt, raw_c, raw_p)
    for name in ("companies", "partners"):
        folded = storage.read_table(spark, lake.silver(name))
        assert _without_load_time(folded) == _without_load_time(storage.read_table(spark, rebuilt.silver(name)))
    before = storage.read_table(spark, lake.silver("companies")).count()
    last = raw_c.where(F.col("ano_mes") == raw_c.agg(F.max("ano_mes")).first()[0])
    fold_history(spark, last, COMPANIES, lake.silver("companies"))
    assert storage.read_table(spark, lake.silver("companies")).count() == before


def test_failed_write_leaves_previous_version_current(spark):
    root = S.new_run_dir(spark, "test-failed-write") + "/t"
    storage.table_overwrite(spark.range(3), root)
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        storage.table_overwrite(bad, root)
    assert sorted(r.id for r in storage.read_table(spark, root).collect()) == [0, 1, 2]
    storage.table_overwrite(spark.range(2), root)
    assert storage.read_table(spark, root).count() == 2


def test_initial_load_refuses_an_existing_table(spark):
    root = S.new_run_dir(spark, "test-initial") + "/t"
    df = spark.createDataFrame([("a", "2025-01")], "k string, ano_mes string")
    storage.initial_load(df, root)
    with pytest.raises(FileExistsError):
        storage.initial_load(df, root)


# A second, invented shard of the same month: two more companies and their partners.
SECOND_COMPANIES = '"00000007";"eta";"2062";"49";"2,00";"03"\n"00000008";"theta";"2062";"49";"3,00";"01"\n'
SECOND_PARTNERS = '"00000007";"2";"ivo";"***444444**";"49"\n"00000007";"2";"jia";"***555555**";"49"\n"00000001";"2";"kai";"***666666**";"49"\n'
