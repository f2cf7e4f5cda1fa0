"""Ownership graph jobs against brute force, and approximate counts against exact ones."""

from __future__ import annotations

import math
from collections import defaultdict, deque

from pyspark.sql import functions as F
from quadro.operators.metrics import approx_capital_quantiles
from quadro.operators.state import COMPANIES, current_state
from quadro.plans import reports, states
from quadro.sources.storage import input_table

EDGE_SCHEMA = "cnpj string, owner_cnpj string"


def brute_closure(edges):
    graph = defaultdict(set)
    for a, b in edges:
        graph[a].add(b)
    out = {}
    for start in {a for a, _ in edges}:
        seen = {}
        queue = deque((b, 1) for b in graph[start])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((n, d + 1) for n in graph[node] if n not in seen)
        for node, d in seen.items():
            out[(start, node)] = d
    return out


def brute_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    return {n: find(n) for n in nodes}


HAND_EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "d"), ("e", "b"), ("f", "g"), ("c", "h")]


def _errors(est, exact):
    rel = [(est.get(k, 0) - v) / max(v, 1) for k, v in exact.items()]
    return math.sqrt(sum(e * e for e in rel) / len(rel)), max(abs(e) for e in rel)


def test_approx_partner_count_within_bounds(spark, sf001):
    exact = {r.cnpj: r.qtde_socios for r in states.distinct_partner_count(spark, sf001).collect()}
    est = {r.cnpj: r.est_socios for r in states.approx_partner_count(spark, sf001).collect()}
    assert set(est) == set(exact)
    rms, worst = _errors(est, exact)
    assert rms <= 0.05 and worst <= 0.25


def test_approx_companies_per_month_within_bounds(spark, sf001):
    raw = input_table(spark, sf001, "companies_raw")
    exact = {
        r.ano_mes: r.n
        for r in raw.groupBy("ano_mes").agg(F.count_distinct(F.nullif(F.trim("cnpj", F.lit(" ")), F.lit(""))).alias("n")).collect()
    }
    est = {r.ano_mes: r.est_companies for r in states.approx_companies_per_month(spark, sf001).collect()}
    rms, worst = _errors(est, exact)
    assert rms <= 0.05 and worst <= 0.25


def test_approx_quantiles_rank_within_tolerance(spark, sf001):
    state = current_state(input_table(spark, sf001, "companies_raw"), COMPANIES)
    values = defaultdict(list)
    for r in state.select("cod_porte", "capital_social").collect():
        if r.capital_social is not None:
            values[r.cod_porte].append(r.capital_social)
    got = {r.cod_porte: r for r in approx_capital_quantiles(state).collect()}
    for code, row in got.items():
        xs = sorted(values.get(code, []))
        n = len(xs)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_hot_companies_are_sketched_and_null_key_kept(spark):
    from quadro.operators.metrics import estimated_partner_counts

    rows = [("hot", f"d{i}") for i in range(3000)] + [(None, f"n{i % 50}") for i in range(2000)]
    rows += [(f"c{i}", f"x{j}") for i in range(40) for j in range(i % 4)] + [("empty", None)]
    df = spark.createDataFrame(rows, "cnpj string, documento_socio string")
    got = {r.cnpj: r.est_socios for r in estimated_partner_counts(df).collect()}
    assert abs(got["hot"] - 3000) <= 0.05 * 3000
    assert abs(got[None] - 50) <= 0.25 * 50
    assert got["empty"] == 0
    assert all(got[f"c{i}"] == i % 4 for i in range(40) if i % 4)


def test_group_summary_matches_plain_counting(spark, sf001):
    groups = {r.cnpj: r.group_id for r in reports.company_groups(spark, sf001).collect()}
    gold = {r.cnpj: r for r in states.gold_company_partners(spark, sf001).collect() if r.cnpj is not None}
    expected = {}
    for cnpj, gid in groups.items():
        row = expected.setdefault(gid, [0, 0, 0, 0, 0])
        row[0] += 1
        g = gold.get(cnpj)
        if g is not None:
            row[1] += 1
            row[2] += int(g.doc_alvo is True)
            row[3] += int(g.flag_socio_estrangeiro)
            row[4] += g.qtde_socios
    got = {
        r.group_id: [r.n_members, r.n_current, r.n_targets, r.n_foreign, r.n_partner_documents]
        for r in reports.economic_group_summary(spark, sf001).collect()
    }
    assert got == expected
