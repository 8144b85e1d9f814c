"""Loads from landed lines against a brute force written in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

from registrolake.functions.text import LATIN1_WHITESPACE, NULL_TOKENS
from registrolake.plans import jobs
from registrolake.sources.tables import read_table


def fields(line: bytes) -> list[str]:
    text = line.decode("iso-8859-1")
    return next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True)) \
        if text else [""]


def token(v):
    return None if v in NULL_TOKENS else v


def strip(v):
    return None if v is None else v.strip(LATIN1_WHITESPACE)


def printable(v):
    return None if v is None else re.sub(r"[^\x20-\x7E]", "", v).strip(" ")


def round_half_up(text):
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def number_ok(v, places):
    if v is None:
        return True
    text = v.replace(",", ".")
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?" if places else r"[+-]?[0-9]+"
    if not re.fullmatch(pattern, text):
        return False
    return abs(round_half_up(text)) < 10 ** 16 if places else -2**31 <= int(text) < 2**31


def landed(spark, data_dir):
    by_member = {}
    for r in read_table(spark, data_dir, "linhas_brutas").collect():
        by_member.setdefault(r["arquivo"], []).append((r["num_linha"], fields(bytes(r["conteudo"]))))
    return by_member


def company_member_ok(lines):
    for _, f in lines:
        if len(f) != 7:
            return False
        cap, nat, qual = (strip(token(f[i])) for i in (4, 2, 3))
        if not (number_ok(cap, True) and number_ok(nat, False) and number_ok(qual, False)):
            return False
    return True


def test_companies_from_lines(spark, small_dir):
    expected = set()
    for member, lines in landed(spark, small_dir).items():
        if member.startswith("EMPRESAS") and company_member_ok(lines):
            for n, f in lines:
                cap = strip(token(f[4]))
                expected.add((member, n, strip(token(f[0])), strip(token(f[1])),
                              None if cap is None else
                              decimal.Decimal(cap.replace(",", ".")).quantize(decimal.Decimal("0.01"))))
    got = {(r["arquivo"], r["linha"], r["cnpj"], r["razao_social"], r["capital_social"])
           for r in jobs.run_bronze_companies_from_lines(spark, small_dir).collect()}
    assert got == expected and expected


def test_partners_from_lines(spark, small_dir):
    first = {}
    for member, lines in sorted(landed(spark, small_dir).items()):
        if not member.startswith("SOCIOS") or any(len(f) != 11 for _, f in lines):
            continue
        for n, f in sorted(lines):
            key = (printable(token(f[0])), printable(token(f[3])))
            first.setdefault(key, (member, n, printable(token(f[2]))))
    got = {(r["cnpj"], r["documento_socio"]): (r["arquivo"], r["linha"], r["nome_socio"])
           for r in jobs.run_bronze_partners_from_lines(spark, small_dir).collect()}
    assert got == first and first
    stamps = {r[0] for r in jobs.run_bronze_partners_from_lines(spark, small_dir)
              .select("data_ingestao").distinct().collect()}
    assert stamps == {dt.datetime(2026, 2, 1)}
