"""Scalar cleaning functions on hand-written values, NULLs and deliberately bad text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quadro.functions import cleaning as C


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_to_null_trims_only_spaces(spark):
    got = one_column(spark, [" 01 ", "  ", "", None, "\t", " a b "], C.blank_to_null)
    assert got == ["01", None, None, None, "\t", "a b"]


def test_normalize_name_collapses_runs_without_trimming(spark):
    got = one_column(spark, ["são  joão\tme", "  a  ", None, "x y", "a\x0bb", "straße"], C.normalize_name)
    assert got == ["SÃO JOÃO ME", " A ", None, "X Y", "A B", "STRASSE"]


def test_lenient_int(spark):
    got = one_column(spark, ["2062", "2.062", "05", "-5", "206-2", "n/a", "99999999999", " 2062", None], C.lenient_int)
    assert got == [2062, 2062, 5, -5, None, None, None, 2062, None]


def test_locale_number(spark):
    got = one_column(spark, ["1.234,56", "0,00", "1234.56", None], C.locale_number)
    assert got == [1234.56, 0.0, 123456.0, None]


@pytest.mark.parametrize("bad", ["abc", "1,2,3"])
def test_locale_number_is_strict(spark, bad):
    with pytest.raises(Exception, match="cannot read a number"):
        one_column(spark, ["1,00", bad], C.locale_number)


def test_locale_number_lenient_mode(spark):
    assert one_column(spark, ["abc", "1,5"], lambda c: C.locale_number(c, strict=False)) == [None, 1.5]


def test_strict_int(spark):
    assert one_column(spark, ["2", "02", " 2 ", None], C.strict_int) == [2, 2, 2, None]


@pytest.mark.parametrize("bad", ["x", "1.0", "", "  ", "99999999999"])
def test_strict_int_fails_on_non_integers(spark, bad):
    with pytest.raises(Exception, match="cannot read an integer"):
        one_column(spark, ["1", bad], C.strict_int)


def test_clean_document(spark):
    got = one_column(spark, ["***.123.456-**", "n/d", "   ", None, "12.345.678/0001-90"], C.clean_document)
    assert got == ["***123456**", "", "", None, "12345678000190"]


FOREIGN_CASES = [
    (2, "***999999**", True),
    (2, "12999999345", True),
    (2, "999*999", True),
    (2, "***999998**", False),
    (3, "***999999**", False),
    (1, "99999999999999", True),
    (1, "999999999999999", False),
    (None, "99999999999999", True),
    (None, "***999999**", None),
    (2, None, None),
]


def test_foreign_partner_predicate(spark):
    df = spark.createDataFrame([(t, d) for t, d, _ in FOREIGN_CASES], "t int, d string")
    got = [r[0] for r in df.select(C.is_foreign("t", "d")).collect()]
    assert got == [want for _, _, want in FOREIGN_CASES]


def test_target_flag_three_valued(spark):
    df = spark.createDataFrame([("03", 2), ("03", 1), (None, 2), (None, 0), ("3", 5)], "c string, q long")
    got = [r[0] for r in df.select(C.is_target("c", "q")).collect()]
    assert got == [True, False, None, False, False]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_local_wall_clock_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instant = 1_768_046_400_123_456  # 2026-01-10 12:00:00.123456 UTC
        df = spark.range(1).select(C.local_wall_clock(C.load_time_literal(instant)).alias("w"))
        assert df.first()["w"] == dt.datetime(2026, 1, 10, 9, 0, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
