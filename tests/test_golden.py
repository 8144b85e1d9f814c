"""Golden fixture from raw records to gold, read from ZIP members and from CSV files.

The 24 records below are made up for the test; each pins one rule (accents kept,
first company row wins, quoting, unknown size, masked documents, orphans, ...).
"""

from __future__ import annotations

import decimal
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from registrolake.operators.layout import apply_layout, read_delimited
from registrolake.plans.warehouse import Warehouse, run_registry_job
from registrolake.schemas import COMPANY_LAYOUT, PARTNER_LAYOUT
from registrolake.sources.delimited import read_delimited_files
from registrolake.sources.zipped import read_zipped_csv, read_zipped_records

COMPANIES = '''"00000001";"  AÇÚCAR UNIÃO LTDA ";"2062";"49";"1000,50";"03";""
"00000002";"BETA; ""FILIAL"" SA";"2054";"10";"000000250000,00";"03";""
"00000003";"GAMA ME";"2135";"50";"";"01";""
"00000004";"DELTA EPP";"2062";"05";"0,00";"02";""
"00000005";"EPSILON SA";"2046";"16";"999999999999,99";"04";""
"00000006";"ZETA\\";"2062";"49";"10,00";"05";""
"00000007";"";"2062";"49";"10,00";"03";""
"00000008";"NA";"2062";"49";"10,00";"03";""
"00000009";"IOTA";"";"49";"10,00";"03";""
"00000010";"KAPPA";"2062";"49";"5,00";"";""
"00000001";"NOME POSTERIOR";"2062";"49";"7,00";"01";""
'''

PARTNERS = '''"00000001";"2";"JOÃO SILVA";"***111111**";"49";"20200115";"4";"BRASIL";"";"";"00"
"00000001";"3";"JOHN DOE";"***222222**";"37";"20230230";"5";"CANADÁ";"***999999**";"ANA";"05"
"00000001";"2";"OUTRA PESSOA";"***111111**";"22";"20210101";"3";"PERU";"";"";"00"
"00000002";"2";"MARIA";"***333333**";"49";"20190301";"6";"*BRA*";"";"";"00"
"00000002";"2";"MARIA BIS";"333333";"49";"20190301";"6";"CHILE";"";"";"00"
"00000003";"2";"PEDRO";"***444444**";"49";"00000000";"2";"";"";"";"00"
"00000003";"2";"PAULA";"***555555**";"49";"20180505";"2";"";"";"";"00"
"00000005";"3";"SEM DOC A";"";"37";"20170707";"0";"EUA";"";"";"00"
"00000005";"3";"SEM DOC B";"";"37";"20170707";"0";"EUA";"";"";"00"
"00000005";"2";"";"***666666**";"49";"20170707";"4";"BRASIL";"";"";"00"
"00000006";"2";"LUIZ";"***777777**";"49";"20160606";"7";"brasil";"";"";"00"
"00000010";"2";"RITA";"***";"49";"20150505";"8";" ";"";"";"00"
"00000099";"1";"ORFAO SA";"12345678000199";"22";"20140404";"0";"BRASIL";"";"";"00"
'''

COMPANY_MEMBER = "K3241.K03200Y1.D50111.EMPRECSV"
PARTNER_MEMBER = "K3241.K03200Y1.D50111.SOCIOCSV"
RUN_TS = "2025-01-15 10:00:00"

D = decimal.Decimal
EXPECTED_GOLD = {
    "00000001": ("AÇÚCAR UNIÃO LTDA", D("1000.50"), 2, True, True),
    "00000002": ('BETA; "FILIAL" SA', D("250000.00"), 1, False, False),
    "00000003": ("GAMA ME", D("0.00"), 2, False, False),
    "00000004": ("DELTA EPP", D("0.00"), 0, False, False),
    "00000005": ("EPSILON SA", D("999999999999.99"), 0, False, False),
    "00000006": ("ZETA\\", D("10.00"), 1, True, False),
    "00000010": ("KAPPA", D("5.00"), 1, True, False),
}
EXPECTED_COUNTS = {"bronze.empresas": 11, "bronze.socios": 11, "silver.empresas": 7,
                   "silver.socios": 8, "gold.empresas": 7}


def write_archives(folder: str) -> list[tuple[str, str]]:
    requests = []
    for name, member, text in (("Empresas.zip", COMPANY_MEMBER, COMPANIES),
                               ("Socios.zip", PARTNER_MEMBER, PARTNERS)):
        path = os.path.join(folder, name)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr(member, text.encode("iso-8859-1"))
            zf.writestr("LEIAME.TXT", b"extra member\n")
        requests.append((path, member))
    return requests


def raw_from_zip(spark, folder):
    lines = read_zipped_csv(spark, write_archives(folder))
    split = read_delimited(lines)
    landed = F.lit("2025-01-15 09:00:00").cast("timestamp_ntz")
    out = []
    for prefix, layout in (("K3241.K03200Y1.D50111.EMPRE", COMPANY_LAYOUT),
                           ("K3241.K03200Y1.D50111.SOCIO", PARTNER_LAYOUT)):
        rows, rejected = apply_layout(split, layout, prefix)
        assert rejected.count() == 0
        out.append(rows.withColumnRenamed("num_linha", "linha").withColumn("recebido_em", landed))
    return out


def raw_from_csv(spark, folder):
    out = []
    for name, text, layout in (("empresas.csv", COMPANIES, COMPANY_LAYOUT),
                               ("socios.csv", PARTNERS, PARTNER_LAYOUT)):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(text.encode("iso-8859-1"))
        out.append(read_delimited_files(spark, path, layout))
    return out


def raw_from_zip_records(spark, folder):
    requests = write_archives(folder)
    return (read_zipped_records(spark, [requests[0]], COMPANY_LAYOUT),
            read_zipped_records(spark, [requests[1]], PARTNER_LAYOUT))


@pytest.mark.parametrize("reader", [raw_from_zip, raw_from_csv, raw_from_zip_records])
def test_golden_fixture(spark, scratch, reader):
    companies, partners = reader(spark, scratch)
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"))
    counts = run_registry_job(wh, companies, partners, RUN_TS)
    assert {c.etapa: c.linhas_gravadas for c in counts} == EXPECTED_COUNTS
    gold = {r["cnpj"]: (r["razao_social"], r["capital_social"], r["total_socios"],
                        r["flag_socio_estrangeiro"], r["doc_alvo"])
            for r in wh.snapshot("gold.empresas", RUN_TS).collect()}
    assert gold == EXPECTED_GOLD
    silver = {r["cnpj"]: r["porte_descricao"] for r in wh.snapshot("silver.empresas", RUN_TS)
              .collect()}
    assert silver == {"00000001": "Médio Porte", "00000002": "Médio Porte",
                      "00000003": "Microempresa", "00000004": "Pequeno Porte",
                      "00000005": "Grande Porte", "00000006": "Desconhecido",
                      "00000010": "Desconhecido"}
    partners_silver = {(r["cnpj"], r["documento_socio"]): r for r in
                       wh.snapshot("silver.socios", RUN_TS).collect()}
    john = partners_silver[("00000001", "222222")]
    assert john["pais"] == "CANAD" and john["representante_legal"] == "***999999**"
    assert john["data_entrada_sociedade"] is None
    assert partners_silver[("00000001", "111111")]["nome_socio"] == "JOO SILVA"
    assert partners_silver[("00000003", "444444")]["data_entrada_sociedade"] is None
    assert ("00000099", "12345678000199") in partners_silver


def test_zip_member_with_wrong_width_fails(spark, scratch):
    path = os.path.join(scratch, "bad.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("M.CSV", '"1";"A";"2062";"49";"1,00";"01";""\n"2";"B"\n'.encode("iso-8859-1"))
    with pytest.raises(ValueError, match="M.CSV.*line 2"):
        read_zipped_records(spark, [(path, "M.CSV")], COMPANY_LAYOUT)
