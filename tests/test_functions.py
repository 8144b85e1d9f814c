"""Column functions on hand-made values, including odd ones, and their laws."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from registrolake.functions import (
    NULL_TOKENS, decode_size, is_foreign, is_target, month_end, month_label, month_start,
    null_tokens, parse_date_or_null, parse_decimal_comma, parse_int_code, printable_ascii,
    stamp_run, strip_mask, strip_whitespace,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values):
    df = one_column(spark, values)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()], \
        [r[0] for r in df.select(fn("v")).collect()]


def test_null_tokens_exact_and_case_sensitive(spark):
    values = list(NULL_TOKENS) + [" NA", "na", "Nan", " ", "x", None]
    by_column, by_name = apply(spark, null_tokens, values)
    assert by_column == by_name
    assert by_column[:len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert by_column[len(NULL_TOKENS):] == [" NA", "na", "Nan", " ", "x", None]


def test_null_tokens_idempotent(spark):
    df = one_column(spark, ["NA", "ok", None, "nan", "#N/A N/A"])
    once = df.select(null_tokens("v").alias("v"))
    twice = once.select(null_tokens("v").alias("v"))
    assert once.collect() == twice.collect()


def test_strip_whitespace_matches_python_strip_on_latin1(spark):
    # Every Latin-1 character around a word: Python's str.strip is the rule.
    values = [chr(c) + "Aç B" + chr(c) for c in range(256)] + ["   ", "", None]
    by_column, by_name = apply(spark, strip_whitespace, values)
    assert by_column == by_name
    expected = [v.strip() if v is not None else None for v in values]
    assert by_column == expected


def test_strip_whitespace_keeps_inner_text(spark):
    values = ["\t\x85AÇÃO;\"X\"\\\xa0 ", "\x0bNOME  COM   ESPACOS\r\n"]
    got, _ = apply(spark, strip_whitespace, values)
    assert got == ["AÇÃO;\"X\"\\", "NOME  COM   ESPACOS"]


def test_printable_ascii_brute_force(spark):
    values = ["JOÃO", "CANADÁ", "\tA B\x85 ", "  ", "\xa0x\xa0", "***1**", None, ""]
    by_column, by_name = apply(spark, printable_ascii, values)
    assert by_column == by_name
    expected = [re.sub(r"[^\x20-\x7E]", "", v).strip(" ") if v is not None else None
                for v in values]
    assert by_column == expected
    assert by_column[0] == "JOO" and by_column[1] == "CANAD"


def test_printable_ascii_idempotent(spark):
    df = one_column(spark, ["JOÃO  ", "\x85 A \x85", None])
    once = df.select(printable_ascii("v").alias("v"))
    assert once.collect() == once.select(printable_ascii("v").alias("v")).collect()


def test_strip_mask(spark):
    values = ["***123456**", "*BRA*", "***", "12345678000199", " *\x85 99 * ", None]
    got, by_name = apply(spark, strip_mask, values)
    assert got == by_name
    assert got == ["123456", "BRA", "", "12345678000199", "99", None]


def test_parse_decimal_comma_values(spark):
    df = one_column(spark, ["1000,50", "000000250000,00", "0,00", "999999999999,99", "1,005",
                            None, "-3,5"])
    got = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert got == [decimal.Decimal(x) if x is not None else None for x in
                   ["1000.50", "250000.00", "0.00", "999999999999.99", "1.01", None, "-3.50"]]


@pytest.mark.parametrize("bad", ["1.000,50", "abc", "1,2,3", "1e5", "99999999999999999,00"])
def test_parse_decimal_comma_fails_on_bad_text(spark, bad):
    df = one_column(spark, ["10,00", bad])
    with pytest.raises(Exception, match="not a decimal number"):
        df.select(parse_decimal_comma("v")).collect()


def test_parse_int_code(spark):
    df = one_column(spark, ["2062", "05", "-7", None])
    assert [r[0] for r in df.select(parse_int_code("v")).collect()] == [2062, 5, -7, None]


@pytest.mark.parametrize("bad", ["x", "1.0", "99999999999", ""])
def test_parse_int_code_fails(spark, bad):
    with pytest.raises(Exception, match="not an integer"):
        one_column(spark, [bad]).select(parse_int_code("v")).collect()


def test_parse_date_or_null(spark):
    values = ["20200115", "00000000", "20230230", "20211331", "2019-03-01", "abc", "", None,
              " 20200115", "2020011", "00010101", "20240229"]
    got = [r[0] for r in one_column(spark, values).select(parse_date_or_null("v")).collect()]
    assert got == [dt.date(2020, 1, 15), None, None, None, None, None, None, None, None, None,
                   dt.date(1, 1, 1), dt.date(2024, 2, 29)]


def test_decode_size(spark):
    values = ["01", "02", "03", "04", "00", "05", "3", "", None, " 03"]
    got = [r[0] for r in one_column(spark, values).select(decode_size("v")).collect()]
    assert got == ["Microempresa", "Pequeno Porte", "Médio Porte", "Grande Porte"] + \
        ["Desconhecido"] * 6


def test_is_foreign(spark):
    values = ["BRASIL", "BRA", "brasil", "Brasil", "", "105", "CANAD", "BRASIL ", None]
    got = [r[0] for r in one_column(spark, values).select(is_foreign("v")).collect()]
    assert got == [False, False, True, True, True, True, True, True, None]


def test_is_target_never_null(spark):
    df = spark.createDataFrame([("03", 2), ("03", 1), ("03", None), (None, 5), ("3", 5),
                                ("04", 9)], "c string, n int")
    got = [r[0] for r in df.select(is_target("c", "n")).collect()]
    assert got == [True, False, False, False, False, False]


def test_month_bucket_and_stamp_ignore_session_time_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.range(1).select(stamp_run("2025-12-31 23:59:59").alias("t"))
            row = df.select(F.col("t").cast("string"), month_label("t"),
                            month_start("t").cast("string"), month_end("t").cast("string")).first()
            assert tuple(row) == ("2025-12-31 23:59:59", "2025_12", "2025-12-01 00:00:00",
                                  "2026-01-01 00:00:00")
            first = spark.range(1).select(month_label(stamp_run("2026-01-01 00:00:00"))).first()[0]
            assert first == "2026_01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_bad_numbers_fail_without_ansi_mode(spark):
    original = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        df = one_column(spark, ["1,00", "abc"])
        with pytest.raises(Exception, match="not a decimal number"):
            df.select(parse_decimal_comma("v")).collect()
        with pytest.raises(Exception, match="not an integer"):
            df.select(parse_int_code("v")).collect()
        assert [r[0] for r in one_column(spark, ["20230230", "20200115"])
                .select(parse_date_or_null("v")).collect()] == [None, dt.date(2020, 1, 15)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)
