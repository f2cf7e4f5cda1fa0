"""Teams against all intersections in plain Python, dossiers on hand rows, compaction by its laws."""

import datetime as dt
import random
from itertools import combinations

from quadro.operators.dossiers import target_dossiers
from quadro.operators.state import COMPANIES, PARTNERS, cleaned_rows
from quadro.operators.teams import common_teams
from quadro.plans.compaction import compact_raw_tables
from quadro.sources.storage import read_table
from tests.conftest import spark_rows

COMPANY = "cnpj string, razao_social string, natureza_juridica string, qualificacao_responsavel string, capital_social string, cod_porte string, dataCarga timestamp, ano_mes string"
PARTNER = "cnpj string, tipo_socio string, nome_socio string, documento_socio string, codigo_qualificacao_socio string, dataCarga timestamp, ano_mes string"
FIRST, LATER = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)


def test_teams_are_all_common_parts_of_boards(spark, tmp_path):
    rng = random.Random(5)
    boards = {f"{c:02}": set(rng.sample("abcdefgh", rng.randint(1, 6))) for c in range(11)}
    boards |= {"90": {"x", "y"}, "91": {"x", "y"}, "92": {"x"}, "93": {"lonely", "alone"}}
    expected = {}
    for n in range(2, len(boards) + 1):
        for chosen in combinations(boards, n):
            common = set.intersection(*(boards[c] for c in chosen))
            if len(common) > 1:
                expected[tuple(sorted(common))] = tuple(c for c in sorted(boards) if common <= boards[c])
    people = spark.createDataFrame([(p, c) for c, board in boards.items() for p in board], "person string, cnpj string")
    found = common_teams(spark, people, f"{tmp_path}/some").collect()
    assert len(found) == len(expected)
    assert {tuple(r.members): tuple(r.companies) for r in found} == expected
    assert all((r.n_members, r.n_companies) == (len(r.members), len(r.companies)) for r in found)
    assert common_teams(spark, people.limit(0), f"{tmp_path}/none").count() == 0


def test_dossiers_hold_all_partners_of_targets(spark):
    companies = [
        ("1", "old name", "2062", "49", "1,00", "03", LATER, "2024-01"),
        ("1", "new name", "2062", "49", "1.000,50", "03", FIRST, "2024-02"),
        ("1", "a lesser name", "2062", "49", "7,00", "03", LATER, "2024-02"),
        ("2", "one partner", "2062", "49", "1,00", "03", FIRST, "2024-01"),
        ("3", "other size", "2062", "49", "1,00", "05", FIRST, "2024-01"),
        (None, "no number", "2062", "49", "1,00", "03", FIRST, "2024-01"),
    ]
    partners = [
        ("1", "2", "left early", "***111111**", "49", FIRST, "2024-01"),
        ("1", "2", "stays", "***000000**", "49", FIRST, "2024-01"),
        ("1", "2", "stays", "***000000**", "22", FIRST, "2024-02"),
        ("1", "1", "same document", "***000000**", "22", FIRST, "2024-02"),
        ("1", "2", "no document", None, "22", FIRST, "2024-02"),
        ("2", "2", "alone", "***000000**", "49", FIRST, "2024-01"),
        *((c, "2", f"p{k}", f"***00000{k}**", "49", FIRST, "2024-01") for c in ("3", None) for k in range(2)),
    ]
    found = target_dossiers(cleaned_rows(spark.createDataFrame(companies, COMPANY), COMPANIES), cleaned_rows(spark.createDataFrame(partners, PARTNER), PARTNERS)).collect()
    assert [tuple(r)[:6] for r in found] == [("1", "NEW NAME", 2062, 1000.5, 2, False)]
    assert [tuple(p) for p in found[0].partners] == [
        (None, 2, "NO DOCUMENT", "22", "2024-02"),
        ("***000000**", 1, "SAME DOCUMENT", "22", "2024-02"),
        ("***000000**", 2, "STAYS", "22", "2024-02"),
        ("***111111**", 2, "LEFT EARLY", "49", "2024-01"),
    ]


def test_compaction_keeps_each_line_once_with_its_first_load(spark, tmp_path):
    line = ("1", " Name", None, "49", "1,00", "03")
    companies = [(*line, LATER, "2024-01"), (*line, FIRST, "2024-01"), (*line, LATER, "2024-02"), ("1", "Name", *line[2:], LATER, "2024-01")]
    partner = (None, "2", "x", None, "49")
    tables = spark.createDataFrame(companies, COMPANY), spark.createDataFrame([(*partner, LATER, "2024-01")] * 3, PARTNER)
    once = [read_table(spark, path) for path in compact_raw_tables(*tables, f"{tmp_path}/raw")]
    assert spark_rows(once[0]) == spark_rows(spark.createDataFrame(companies[1:], COMPANY))
    assert spark_rows(once[1]) == spark_rows(tables[1].limit(1))
    twice = compact_raw_tables(*once, f"{tmp_path}/raw")
    assert [spark_rows(read_table(spark, path)) for path in twice] == [spark_rows(rows) for rows in once]
