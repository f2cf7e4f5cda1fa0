"""Ownership loops, owner weights, similar names and month overlap against plain versions of the same results."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from quadro import session as S
from quadro.operators.influence import influential_owners
from quadro.operators.loops import ownership_loops
from quadro.plans import reports
from tests.conftest import assert_same_rows, data_root, duck, spark_rows

LATEST_PARTNERS = r"""
    WITH cleaned AS (
      SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS document,
        upper(regexp_replace(nome_socio, '[ \t\n\r\f\v]+', ' ', 'g')) AS name, ano_mes
      FROM partners_raw)
    SELECT DISTINCT cnpj, document, name FROM cleaned WHERE cnpj IS NOT NULL QUALIFY ano_mes = max(ano_mes) OVER (PARTITION BY cnpj)
"""


def _owner(document: str | None) -> str | None:
    digits = (document or "").replace("*", "")
    return digits[:8] if re.fullmatch("[0-9]{14}", digits) and digits != "9" * 14 else None


def _reached(start: str, owners: dict[str, set[str]]) -> set[str]:
    seen, level = set(), {start}
    while level:
        level = {o for company in level for o in owners.get(company, ())} - seen
        seen |= level
    return seen


def _loops(edges) -> Counter:
    """Each company that reaches itself, with all that it reaches and that reach it."""
    owners = defaultdict(set)
    for company, owner in edges:
        owners[company].add(owner)
    above = {company: _reached(company, owners) for company in owners}
    expected = Counter()
    for company, reached in above.items():
        loop = {other for other in reached if company in above.get(other, ())}
        if company in reached:
            expected[company, min(loop), len(loop)] += 1
    return expected


def _edges(spark, edges):
    return spark.createDataFrame(edges, "cnpj string, owner_cnpj string")


def test_loops_of_any_length_and_shape(spark):
    dealt = random.Random(5)
    ring = [f"r{k:03d}" for k in range(150)]
    edges = list(zip(ring, ring[1:] + ring[:1])) + [("r003", "r003"), ("alone", "alone"), ("below", "r010"), ("r020", "above"), ("above", "top")]
    edges += [(f"g{dealt.randrange(60)}", f"g{dealt.randrange(60)}") for _ in range(75)]
    edges += [(f"c{k:03d}", f"c{k + 1:03d}") for k in range(60)] + edges[:5] + [(None, "r001"), ("r001", None)]
    got = ownership_loops(spark, _edges(spark, edges), S.new_run_dir(spark, "test-loops"))
    assert_same_rows(spark_rows(got), _loops([e for e in edges if None not in e]))


def test_no_loops_without_edges(spark):
    assert ownership_loops(spark, _edges(spark, []), S.new_run_dir(spark, "test-no-loops")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_circular_ownership_equals_a_search_per_company(spark, scale):
    folder = str(data_root() / scale)
    edges = [(cnpj, _owner(document)) for cnpj, document, _ in duck(folder).sql(LATEST_PARTNERS).fetchall() if _owner(document)]
    assert_same_rows(spark_rows(reports.circular_ownership(spark, folder)), _loops(edges))


def _weights(rows) -> dict:
    """The weights as the solution of one dense system of equations."""
    owners = defaultdict(set)
    for cnpj, document, name in rows:
        owner = _owner(document)
        owners[cnpj].add((owner, None, None) if owner else (None, document, name))
    place = {cnpj: k for k, cnpj in enumerate(owners)}
    passed = np.zeros((len(place), len(place)))
    for cnpj, own in owners.items():
        for owner in own:
            if owner[0] in place:
                passed[place[owner[0]], place[cnpj]] += 0.85 / len(own)
    weight = np.linalg.solve(np.eye(len(place)) - passed, passed.sum(axis=1))
    expected = defaultdict(float)
    for cnpj, own in owners.items():
        for owner in own:
            expected[owner] += 0.85 * (1 + weight[place[cnpj]]) / len(own)
    return expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_owner_weights_solve_the_equations(spark, scale):
    folder = str(data_root() / scale)
    expected = _weights(duck(folder).sql(LATEST_PARTNERS).fetchall())
    got = {tuple(row)[:3]: row.weight for row in reports.influential_owners(spark, folder).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_weights_in_a_loop_without_a_way_out(spark):
    """Two companies that only own each other keep passing on 85 %: 0.85 / 0.15 each."""
    rows = [("00000001", "00000002000100", "b", "2024-01"), ("00000002", "00000001000100", "a", "2024-01")]
    rows.append(("00000002", "00000009000100", "left", "2023-01"))
    partners = spark.createDataFrame(rows, "cnpj string, documento_socio string, nome_socio string, ano_mes string")
    got = {row.owner_cnpj: row.weight for row in influential_owners(spark, partners, S.new_run_dir(spark, "test-weights")).collect()}
    assert got == pytest.approx({"00000001": 0.85 / 0.15, "00000002": 0.85 / 0.15}, rel=1e-9)


def _edits(one: str, two: str) -> int:
    before = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        now = [i]
        for j, b in enumerate(two, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (a != b)))
        before = now
    return before[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_company_names_equal_all_pairs(spark, scale):
    folder = str(data_root() / scale)
    con = duck(folder)
    latest = "SELECT DISTINCT trim(cnpj, ' ') AS cnpj, razao_social FROM companies_raw WHERE trim(cnpj, ' ') <> '' QUALIFY ano_mes = max(ano_mes) OVER (PARTITION BY trim(cnpj, ' '))"
    name_of = {}
    for cnpj, name in con.sql(latest).fetchall():
        plain = "".join(c for c in unicodedata.normalize("NFD", name or "").upper() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
        name_of[cnpj] = max(name_of.get(cnpj, ""), plain)
    bearers = defaultdict(list)
    for cnpj, name in sorted(name_of.items()):
        if name:
            bearers[name].append(cnpj)
    con.execute("CREATE TABLE names (name VARCHAR)")
    con.executemany("INSERT INTO names VALUES (?)", [[name] for name in bearers])
    pairs = con.sql("""
        SELECT * FROM (SELECT a.name AS one, b.name AS two, levenshtein(a.name, b.name) AS edits, greatest(length(a.name), length(b.name)) // 10 AS allowed
        FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= greatest(length(a.name), length(b.name)) // 10) WHERE edits <= allowed
    """).fetchall()
    expected = Counter((a, b, edits, tuple(bearers[a]), tuple(bearers[b])) for a, b, edits, _ in pairs)
    assert_same_rows(spark_rows(reports.similar_company_names(spark, folder)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_overlap_is_close_to_exact_counts(spark, scale):
    folder = str(data_root() / scale)
    months = defaultdict(set)
    for month, cnpj in duck(folder).sql("SELECT DISTINCT ano_mes, trim(cnpj, ' ') FROM companies_raw").fetchall():
        months[month] |= {cnpj} - {None, ""}
    got = {(row.month_a, row.month_b): row for row in reports.month_overlap(spark, folder).collect()}
    assert sorted(got) == sorted(combinations(sorted(months), 2))
    for (a, b), row in got.items():
        total = len(months[a] | months[b])
        assert abs(row.est_total - total) <= 0.05 * total + 1 and abs(row.est_shared - len(months[a] & months[b])) <= 0.05 * total + 1
