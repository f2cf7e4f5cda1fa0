"""Alerts of new targets against plain Python that judges every company after every load run."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quadro import session as S
from quadro.sources.storage import input_table
from quadro.streaming.alerts import TargetWatcher, target_alerts
from quadro.streaming.gold import tagged_union
from tests.conftest import assert_same_rows, data_root, spark_rows


def _expected(companies, partners) -> Counter:
    """``companies``: (cnpj, size code, month, run); ``partners``: (cnpj, document, run)."""
    runs = defaultdict(lambda: ([], []))
    for cnpj, code, month, at in companies:
        runs[at][0].append(((cnpj or "").strip(" "), (month, (code or "").strip(" "))))
    for cnpj, document, at in partners:
        if document is not None:
            runs[at][1].append(((cnpj or "").strip(" "), re.sub("[^0-9*]", "", document)))
    size, documents, alerts = {}, defaultdict(set), {}
    for at in sorted(runs):
        for cnpj, state in runs[at][0]:
            size[cnpj] = max(size.get(cnpj, state), state)
        for cnpj, document in runs[at][1]:
            documents[cnpj].add(document)
        for cnpj in {row[0] for kind in runs[at] for row in kind} - {""} - alerts.keys():
            if size.get(cnpj, ("", ""))[1] == "03" and len(documents[cnpj]) > 1:
                alerts[cnpj] = (at, len(documents[cnpj]))
    return Counter((cnpj, *alert) for cnpj, alert in alerts.items())


def _rows(spark, folder) -> tuple[list, list]:
    at = F.unix_micros("dataCarga")
    companies = input_table(spark, folder, "companies_raw").select("cnpj", "cod_porte", "ano_mes", at).distinct().collect()
    return companies, input_table(spark, folder, "partners_raw").select("cnpj", "documento_socio", at).distinct().collect()


def _got(alerts) -> Counter:
    return spark_rows(alerts.select("cnpj", F.unix_micros("alerted_at"), "qtde_socios"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_a_check_after_every_run(spark, scale):
    folder = str(data_root() / scale)
    expected = _expected(*_rows(spark, folder))
    assert expected
    assert_same_rows(_got(target_alerts(spark, folder)), expected)


def test_a_run_cut_over_batches_and_a_stopped_batch_change_nothing(spark, monkeypatch):
    """Rows made up here: in run 2 company b looks like a target until the second half of the run arrives."""
    run = S.new_run_dir(spark, "test-alerts")
    companies = [("a", "03", "2024-01", 1), ("b", "01", "2024-01", 1), ("b", "03", "2024-02", 2), ("b", "05", "2024-02", 2), ("c", "03", "2024-02", 3), ("a", "01", "2024-03", 3)]
    partners = [("b", "***111111**", 1), ("b", "***222222**", 1), ("a", "***111111**", 2), ("a", "***222222**", 2), ("a", "***333333**", 2), ("c", "", 3), ("c", "***1", 3)]
    parts = [(companies[:3], partners[:4]), (companies[3:4], partners[4:5]), (companies[4:], partners[5:])]
    for k, (some_companies, some_partners) in enumerate(parts):
        rows = [(cnpj, "name", "2062", "49", "1,00", code, month, at) for cnpj, code, month, at in some_companies]
        frame = spark.createDataFrame(rows, "cnpj string, razao_social string, natureza_juridica string, qualificacao_responsavel string, capital_social string, cod_porte string, ano_mes string, at long")
        frame.withColumn("dataCarga", F.timestamp_seconds("at")).drop("at").coalesce(1).write.parquet(f"{run}/companies/{k}")
        rows = [(cnpj, "2", "name", document, "49", "2024-01", at) for cnpj, document, at in some_partners]
        frame = spark.createDataFrame(rows, "cnpj string, tipo_socio string, nome_socio string, documento_socio string, codigo_qualificacao_socio string, ano_mes string, at long")
        frame.withColumn("dataCarga", F.timestamp_seconds("at")).drop("at").coalesce(1).write.parquet(f"{run}/partners/{k}")

    watcher = TargetWatcher(f"{run}/state")
    for k in range(3):
        batch = tagged_union(spark.read.parquet(f"{run}/companies/{k}"), spark.read.parquet(f"{run}/partners/{k}"))
        if k == 2:
            with monkeypatch.context() as patched:
                patched.setattr(S, "write_marker", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))  # the process ends before the batch is noted
                with pytest.raises(KeyboardInterrupt):
                    watcher(batch, k)
        watcher(batch, k)
    micros = 1_000_000
    expected = _expected([(*row[:3], row[3] * micros) for row in companies], [(*row[:2], row[2] * micros) for row in partners])
    assert set(expected) == {("a", 2 * micros, 3), ("c", 3 * micros, 2)}
    assert_same_rows(_got(watcher.finish(spark)), expected)
    assert_same_rows(_got(watcher.finish(spark)), expected)
