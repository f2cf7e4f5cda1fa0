"""Iterative network jobs: what passes through the driver, and what later rounds still hold."""

from __future__ import annotations

import pytest

from quadro import session as S
from quadro.operators import influence


def test_later_rounds_hold_only_companies_above_a_loop(spark):
    # x and y own each other, z owns a part of y; the chain c0 to c3 ends.
    links = [("x", "y", 0.85), ("y", "x", 0.425), ("y", "z", 0.425), ("c0", "c1", 0.85), ("c1", "c2", 0.85), ("c2", "c3", 0.85)]
    work = S.new_run_dir(spark, "test-influence")
    weights = dict(influence._company_weights(spark, spark.createDataFrame(links, "cnpj string, owner_cnpj string, share double"), 1e-10, work).collect())
    x = (0.425 + 0.425 * 0.85) / (1 - 0.425 * 0.85)
    y = 0.85 * (1 + x)
    expected = {"x": x, "y": y, "z": 0.425 * (1 + y), "c0": 0.0, "c1": 0.85, "c2": 0.85 * 1.85, "c3": 0.85 * (1 + 0.85 * 1.85)}
    assert weights == pytest.approx(expected, abs=1e-9)
    assert {r.cnpj for r in spark.read.parquet(f"{work}/weights/round=2").collect()} == {"x", "y", "z"}
