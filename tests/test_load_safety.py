"""Loads that write all or nothing, merge once, and keep streamed, loaded and spread rows readable."""

from __future__ import annotations

import pytest

from quadro import session as S
from quadro.plans import loads, tables
from quadro.plans.lake import  raw_table
from quadro.sources.storage import input_table
from tests.conftest import assert_same_rows, spark_rows


def _bronze_counts(spark, lake):
    return [raw_table(spark, lake.bronze(name), name).count() if S.path_exists(spark, lake.bronze(name)) else 0 for name in ("companies", "partners")]


def test_preview_returns_whole_rows_of_the_month(spark, sf001):
    got = spark_rows(tables.preview_companies(spark, sf001))
    month = spark_rows(tables.month_filter(input_table(spark, sf001, "companies_raw"), tables.PREVIEW_MONTH))
    assert sum(got.values()) == min(tables.PREVIEW_ROWS, sum(month.values())) and not got - month
