"""Final partners behind companies and people's portfolios against plain Python over the same tables."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from quadro.plans import reports
from quadro.plans.lake import Lake
from quadro.plans.rollback import undo_last_load
from tests.conftest import assert_same_rows, data_root, duck, spark_rows

WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_final_partners_equal_a_search_per_company(spark, scale):
    folder = str(data_root() / scale)
    rows = duck(folder).sql(r"""
        WITH cleaned AS (
          SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, CAST(trim(tipo_socio) AS INTEGER) AS tipo, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS document,
            upper(regexp_replace(nome_socio, '[ \t\n\r\f\v]+', ' ', 'g')) AS name, ano_mes
          FROM partners_raw)
        SELECT DISTINCT cnpj, tipo, document, name FROM cleaned WHERE cnpj IS NOT NULL QUALIFY ano_mes = max(ano_mes) OVER (PARTITION BY cnpj)
    """).fetchall()
    companies, ends, steps = {r[0] for r in rows}, defaultdict(set), defaultdict(set)
    for cnpj, *partner in rows:
        digits = (partner[1] or "").replace("*", "")
        owner = digits[:8] if len(digits) == 14 and digits != "9" * 14 else None
        (steps[cnpj].add(owner) if owner in companies else ends[cnpj].add(tuple(partner)))
    expected = Counter()
    for cnpj in companies:
        level, seen, found, depth = {cnpj}, {cnpj}, {}, 0
        while level:
            depth += 1
            for company in level:
                for partner in ends[company]:
                    found.setdefault(partner, depth)
            level = {o for company in level for o in steps[company]} - seen
            seen |= level
        expected.update((cnpj, *partner, depth) for partner, depth in found.items())
    assert_same_rows(spark_rows(reports.ultimate_owners(spark, folder)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_portfolios_equal_plain_python(spark, scale):
    folder = str(data_root() / scale)
    companies = defaultdict(set)
    for cnpj, document, name in duck(folder).sql("SELECT DISTINCT trim(cnpj, ' '), documento_socio, nome_socio FROM partners_raw").fetchall():
        document = re.sub("[^0-9*]", "", document or "")
        letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c) != "Mn")
        person = WHITE_SPACE.sub(" ", letters.upper()).strip(" "), document[3:9]
        if cnpj and person[0] and person[1] != "999999" and re.fullmatch(r"\*{3}[0-9]{6}\*{2}|[0-9]{11}", document):
            companies[person].add(cnpj)
    expected = Counter((*person, len(own), tuple(sorted(own))) for person, own in companies.items())
    assert_same_rows(spark_rows(reports.person_portfolios(spark, folder)), expected)


def test_an_undone_run_no_longer_counts_in_bronze(spark, sf0001, tmp_path):
    lake = Lake(str(tmp_path), {name: f"{sf0001}/{name}_raw.parquet" for name in ("companies", "partners")})
    before = lake.bronze_rows(spark, "companies").count() + lake.bronze_rows(spark, "partners").count()
    first = undo_last_load(spark, lake)
    after = lake.bronze_rows(spark, "companies").count() + lake.bronze_rows(spark, "partners").count()
    assert after < before
    assert undo_last_load(spark, lake) < first
