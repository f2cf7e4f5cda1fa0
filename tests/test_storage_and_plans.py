"""Storage rules (appends, schema checks, CSV sample) and the shape of the plans Spark runs."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from quadro import session as S
from quadro.operators.normalize import normalize_companies, normalize_partners
from quadro.plans import states, tables
from quadro.sources import storage
from quadro.sources.storage import input_table
from tests.conftest import assert_same_rows, spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_gold_plans_have_no_python(spark, sf001):
    companies = input_table(spark, sf001, "companies_raw")
    partners = input_table(spark, sf001, "partners_raw")
    for df in (normalize_companies(companies), normalize_partners(partners), states.gold_from_raw(companies, partners)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_gold_scans_read_only_needed_columns(spark, sf001):
    df = states.gold_from_raw(input_table(spark, sf001, "companies_raw"), input_table(spark, sf001, "partners_raw"))
    text = plan_text(df)
    assert "struct<cnpj:string,tipo_socio:string,documento_socio:string>" in text


def test_month_filter_reads_one_partition(spark, sf001):
    path = S.new_run_dir(spark, "t-prune") + "/partners"
    storage.partitioned_append(input_table(spark, sf001, "partners_raw"), path)
    df = tables.month_filter(spark.read.parquet(path), "2024-05")
    plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(ano_mes" in plan and "= 2024-05)]" in plan
    raw = input_table(spark, sf001, "partners_raw")
    assert df.count() == raw.where(F.col("ano_mes") == "2024-05").count()


def test_partition_path_append_refuses_other_months_and_matches_layout(spark, sf001):
    raw = input_table(spark, sf001, "partners_raw").where(F.col("ano_mes").isin("2024-05", "2024-06"))
    root = S.new_run_dir(spark, "t-ppa") + "/partners"
    with pytest.raises(ValueError):
        storage.partition_path_append(raw, root, "2024-05")
    assert not S.path_exists(spark, root)
    for m in ("2024-05", "2024-06"):
        storage.partition_path_append(raw.where(F.col("ano_mes") == m), root, m)
    other = S.new_run_dir(spark, "t-pa") + "/partners"
    storage.partitioned_append(raw, other)
    assert spark.read.parquet(root).schema == spark.read.parquet(other).schema
    assert_same_rows(spark_rows(spark.read.parquet(root)), spark_rows(raw))
    data_files = [p for p in S.list_files_recursive(spark, root) if p.endswith(".parquet")]
    assert "ano_mes" not in spark.read.parquet(data_files[0]).columns


def test_schema_checked_append_names_the_difference(spark):
    path = S.new_run_dir(spark, "t-schema") + "/t"
    base = spark.createDataFrame([("a", "1,00", "2025-01")], "k string, capital_social string, ano_mes string")
    storage.partitioned_append(base, path)
    with pytest.raises(storage.SchemaMismatch, match="unknown column 'extra'"):
        storage.partitioned_append(base.withColumn("extra", F.lit("x")), path)
    with pytest.raises(storage.SchemaMismatch, match="column 'capital_social' is double"):
        storage.partitioned_append(base.withColumn("capital_social", F.lit(1.0)), path)
    storage.partitioned_append(base.select("ano_mes", "capital_social", "k"), path)
    assert spark.read.parquet(path).count() == 2


def test_sample_export_is_one_csv_file_that_reads_back(spark):
    # made-up rows with separators, quotes, line breaks, an empty string and NULLs
    rows = [("1", 2, 'a,"b"', "", None, "2025-01"), ("2", None, "x\ny", "***1**", "05", "2025-02"), ("3", 1, " z ", None, "", "2025-02")]
    df = spark.createDataFrame(rows, "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string, ano_mes string")
    folder = S.new_run_dir(spark, "t-sample") + "/sample"
    path = storage.single_csv_sample(df, folder, n=500)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    local = path.replace("file:", "")
    with open(local, newline="") as fh:
        reader = list(csv.reader(fh))
    assert reader[0] == df.columns
    back = tables.read_sample(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_sample_export_caps_rows(spark):
    folder = S.new_run_dir(spark, "t-sample-cap") + "/sample"
    storage.single_csv_sample(spark.range(2000).withColumn("v", F.col("id") * 2), folder, n=500)
    back = spark.read.option("header", True).csv(folder)
    assert back.count() == 500 and back.distinct().count() == 500


def test_read_delimited_files_binds_by_position_and_refuses_empty_list(spark, tmp_path):
    from quadro.schemas import COMPANY_RAW_SCHEMA

    # invented company lines, one file in UTF-8 and one in ISO-8859-1
    (tmp_path / "a.EMPRECSV").write_text('"1";"joão";"2062";"49";"1,00";"03";"extra"\n\n"2";"b"\n', encoding="utf-8")
    (tmp_path / "b.EMPRECSV").write_bytes('"3";"ção";"1";"1";"2,00";""\n'.encode("iso-8859-1"))
    utf = storage.read_delimited(spark, [str(tmp_path / "a.EMPRECSV")], COMPANY_RAW_SCHEMA)
    got = {r.cnpj: r for r in utf.collect()}
    assert set(got) == {"1", "2"} and got["1"].razao_social == "joão" and got["2"].natureza_juridica is None
    latin = storage.read_delimited(spark, [str(tmp_path / "b.EMPRECSV")], COMPANY_RAW_SCHEMA, encoding="iso-8859-1")
    assert latin.first().razao_social == "ção" and latin.first().cod_porte is None
    both = storage.read_delimited(spark, [str(tmp_path / "a.EMPRECSV"), str(tmp_path / "a.EMPRECSV")])
    assert both.count() == 4 and both.columns[0] == "_c0"
    with pytest.raises(storage.EmptyInput):
        storage.read_delimited(spark, [])


def test_sample_export_rows_are_distinct_rows_of_the_partner_state(spark, sf001):
    from quadro.operators.state import PARTNERS, current_state

    sample = tables.silver_sample_export(spark, sf001)
    assert sample.count() == tables.SAMPLE_ROWS and sample.distinct().count() == tables.SAMPLE_ROWS
    state = current_state(input_table(spark, sf001, "partners_raw"), PARTNERS).drop("dataCarga")
    assert sample.drop("dataCarga").exceptAll(state).isEmpty()
