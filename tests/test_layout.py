"""Line splitting, positional layouts and line validation.

Splitting is checked against Python's csv module (brute force) on the landed lines,
and by an exact round trip on generated fields with quotes, separators, backslashes
and control characters.
"""

from __future__ import annotations

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrolake.operators.layout import apply_layout, check_raw_lines, read_delimited
from registrolake.schemas import COMPANY_LAYOUT
from registrolake.sources.tables import read_table


def python_fields(line: bytes) -> list[str]:
    text = line.decode("iso-8859-1")
    return next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True,
                           escapechar=None, strict=False)) if text else [""]


def encode_line(fields: list[str]) -> bytes:
    return ";".join('"' + f.replace('"', '""') + '"' for f in fields).encode("iso-8859-1")


def lines_frame(spark, members: dict[str, list[bytes]]):
    rows = [(i, member, n + 1, line) for i, (member, n, line) in enumerate(
        (m, n, line) for m, lines in members.items() for n, line in enumerate(lines))]
    return spark.createDataFrame(rows, "linha_id long, arquivo string, num_linha long, "
                                       "conteudo binary")


def test_split_matches_python_csv_on_landed_lines(spark, small_dir):
    lines = read_table(spark, small_dir, "linhas_brutas")
    got = {(r["arquivo"], r["num_linha"]): list(r["campos"])
           for r in read_delimited(lines).collect()}
    for r in lines.collect():
        assert got[(r["arquivo"], r["num_linha"])] == python_fields(bytes(r["conteudo"]))


latin1_text = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=255,
                                             blacklist_characters="\n"), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(latin1_text, min_size=1, max_size=12), min_size=1, max_size=6))
def test_split_round_trip(spark, records):
    # Made-up fields with quotes, ';', backslashes, U+0085 and CR inside.
    df = lines_frame(spark, {"EMPRESAS01.D2601.K9.CSV": [encode_line(r) for r in records]})
    got = [list(r["campos"]) for r in read_delimited(df).orderBy("num_linha").collect()]
    assert got == records


def test_split_keeps_backslash_and_control_characters(spark):
    line = '"ZETA\\";"A;B";"""Q""";"";"\x85x\r"'.encode("iso-8859-1")
    df = lines_frame(spark, {"EMPRESAS01.D2601.K9.CSV": [line]})
    row = read_delimited(df).first()
    assert list(row["campos"]) == ["ZETA\\", "A;B", '"Q"', "", "\x85x\r"]
    assert row["n_campos"] == 5


def test_apply_layout_rejects_member_with_wrong_width(spark):
    good = [encode_line(["1", "A", "2062", "49", "1,00", "01", ""])] * 3
    bad = good[:1] + [encode_line(["2", "B", "2062"])] + good[:1] + \
        [encode_line(["3"] * 8)]
    df = lines_frame(spark, {"EMPRESAS01.D2601.K0.CSV": good, "EMPRESAS01.D2601.K3.CSV": bad})
    rows, rejected = apply_layout(read_delimited(df), COMPANY_LAYOUT, "EMPRESAS")
    assert {r["arquivo"] for r in rows.collect()} == {"EMPRESAS01.D2601.K0.CSV"}
    assert rows.count() == 3
    assert [tuple(r) for r in rejected.collect()] == [("EMPRESAS01.D2601.K3.CSV", 2)]
    assert rows.columns == ["arquivo", "num_linha", *COMPANY_LAYOUT]


def test_check_raw_lines_reasons(spark):
    company = ["1", "A", "2062", "49", "1,00", "01", ""]
    lines = {
        "EMPRESAS01.D2601.K3.CSV": [
            encode_line(company),
            encode_line(company[:6]),
            encode_line(["1", "A", "x", "49", "1.000,50", "01", ""]),
            encode_line(["1", "A", "2062", "4 9", "abc", "01", ""]),
            encode_line(["1", "A", " 2062 ", "NA", " 10,5 ", "01", ""]),
            encode_line(["1", "A", "2062", "49", "10,005", "01", ""]),
            encode_line(["1", "A", "2062", "49", "9999999999999999,994", "01", ""]),
            encode_line(["1", "A", "2062", "49", "9999999999999999,995", "01", ""]),
        ],
        "SOCIOS01.D2601.K3.CSV": [encode_line(["1"] * 11), encode_line(["1"] * 12),
                                  encode_line(["1", "2", "X", "D", "4", "2023-02-30"] + ["z"] * 5)],
    }
    got = {(r["arquivo"][:8], r["num_linha"], r["motivo"], r["n_campos"])
           for r in check_raw_lines(read_delimited(lines_frame(spark, lines))).collect()}
    assert got == {
        ("EMPRESAS", 2, "largura", 6),
        ("EMPRESAS", 3, "natureza_juridica", 7),
        ("EMPRESAS", 3, "capital_social", 7),
        ("EMPRESAS", 4, "qualificacao_responsavel", 7),
        ("EMPRESAS", 4, "capital_social", 7),
        ("EMPRESAS", 8, "capital_social", 7),
        ("SOCIOS01", 2, "largura", 12),
    }


def test_landed_k3_members_fail_and_others_load(spark, small_dir):
    lines = read_table(spark, small_dir, "linhas_brutas")
    failing = {r["arquivo"] for r in check_raw_lines(read_delimited(lines)).collect()}
    assert failing and all(".K3." in m for m in failing)
    widths = read_delimited(lines).where(~F.col("arquivo").contains(".K3.")) \
        .select("n_campos").distinct().collect()
    assert {r[0] for r in widths} <= {7, 11}
