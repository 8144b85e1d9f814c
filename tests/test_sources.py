"""ZIP members, JDBC round trips and stored-layer reads."""

from __future__ import annotations

import os
import zipfile

import pytest
from registrolake.sources.zipped import read_zipped_csv


def make_archive(folder, name, members):
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for member, data in members.items():
            zf.writestr(member, data)
    return path


def test_zip_lines_split_only_at_newline(spark, scratch):
    path = make_archive(scratch, "a.zip", {"M.CSV": b"one\r\ntwo\x85\n\nlast", "X.TXT": b"x"})
    rows = read_zipped_csv(spark, [(path, "M.CSV")]).orderBy("num_linha").collect()
    assert [(r["arquivo"], r["num_linha"], bytes(r["conteudo"])) for r in rows] == [
        ("M.CSV", 1, b"one\r"), ("M.CSV", 2, b"two\x85"), ("M.CSV", 3, b""), ("M.CSV", 4, b"last")]


def test_zip_archive_named_by_address(spark, scratch):
    path = make_archive(scratch, "u.zip", {"M.CSV": b"one\n"})
    assert read_zipped_csv(spark, [(f"file://{path}", "M.CSV")]).count() == 1


def test_zip_missing_member_fails_naming_it(spark, scratch):
    path = make_archive(scratch, "b.zip", {"OTHER.CSV": b"x\n"})
    with pytest.raises(Exception, match="WANTED.CSV"):
        read_zipped_csv(spark, [(path, "WANTED.CSV")]).collect()


def test_zip_reads_many_members_in_parallel(spark, scratch):
    requests = []
    for i in range(5):
        data = b"".join(b"line %d\n" % n for n in range(20000))
        requests.append((make_archive(scratch, f"m{i}.zip", {f"M{i}.CSV": data}), f"M{i}.CSV"))
    df = read_zipped_csv(spark, requests)
    assert df.rdd.getNumPartitions() == 5
    assert df.count() == 100000
    assert df.groupBy("arquivo").agg({"num_linha": "max"}).collect()[0][1] == 20000


def test_delimited_files_quoted_line_break_is_one_row(spark, scratch):
    from registrolake.schemas import COMPANY_LAYOUT
    from registrolake.sources.delimited import read_delimited_files

    path = os.path.join(scratch, "empresas.csv")
    with open(path, "wb") as f:
        f.write('"1";"LINHA\nQUEBRADA";"2062";"49";"1,00";"01";""\n'
                '"2";"B";"2062";"49";"2,00";"02";""\n'.encode("iso-8859-1"))
    rows = read_delimited_files(spark, path, COMPANY_LAYOUT, multi_line=True).orderBy("linha")
    assert [r["razao_social"] for r in rows.collect()] == ["LINHA\nQUEBRADA", "B"]


@pytest.mark.parametrize("line", ['"1";"A";"2062"', '"1";"A";"2062";"49";"1,00";"01";"";"x"'])
def test_delimited_files_wrong_width_fails(spark, scratch, line):
    from registrolake.schemas import COMPANY_LAYOUT
    from registrolake.sources.delimited import read_delimited_files

    path = os.path.join(scratch, "empresas.csv")
    with open(path, "wb") as f:
        f.write(('"1";"A";"2062";"49";"1,00";"01";""\n' + line + "\n").encode("iso-8859-1"))
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        read_delimited_files(spark, path, COMPANY_LAYOUT).select("cnpj").collect()
