"""Record layouts, layer schemas and the layer table DDL.

Column names stay in Portuguese: they are the registry's own field names and the
output format consumers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of a company record in the publisher's delimited file.
COMPANY_LAYOUT = (
    "cnpj", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "cod_porte", "ente_federativo",
)

# Field order of a partner record in the publisher's delimited file.
PARTNER_LAYOUT = (
    "cnpj", "tipo_socio", "nome_socio", "documento_socio", "codigo_qualificacao_socio",
    "data_entrada_sociedade", "faixa_etaria", "pais", "representante_legal",
    "nome_representante", "qualificacao_representante",
)

# Where a raw record came from: member name, line inside it, landing time.
POSITION_COLUMNS = ("arquivo", "linha", "recebido_em")

# File order of raw records: landing time, then member, then line.
FILE_ORDER = ("recebido_em", "arquivo", "linha")

DECIMAL_CAPITAL = T.DecimalType(18, 2)


def layout_schema(layout: tuple[str, ...]) -> T.StructType:
    """All-text schema for the fields of one layout, as read from the file."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in layout])


RAW_POSITION_FIELDS = [
    T.StructField("arquivo", T.StringType(), True),
    T.StructField("linha", T.LongType(), True),
    T.StructField("recebido_em", T.TimestampNTZType(), True),
]

RAW_COMPANIES_SCHEMA = T.StructType(layout_schema(COMPANY_LAYOUT).fields + RAW_POSITION_FIELDS)
RAW_PARTNERS_SCHEMA = T.StructType(layout_schema(PARTNER_LAYOUT).fields + RAW_POSITION_FIELDS)

BRONZE_COMPANIES_DDL = (
    "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
    "capital_social decimal(18,2), cod_porte string, data_ingestao timestamp_ntz, ano_mes string, "
    "arquivo string, linha bigint, recebido_em timestamp_ntz"
)
BRONZE_PARTNERS_DDL = (
    "cnpj string, tipo_socio string, nome_socio string, documento_socio string, "
    "codigo_qualificacao_socio string, data_entrada_sociedade date, faixa_etaria string, "
    "pais string, representante_legal string, nome_representante string, "
    "qualificacao_representante string, data_ingestao timestamp_ntz, ano_mes string, "
    "arquivo string, linha bigint, recebido_em timestamp_ntz"
)
SILVER_COMPANIES_DDL = (
    "cnpj string, razao_social string, natureza_juridica int, capital_social decimal(18,2), "
    "porte_descricao string, cod_porte string, data_processamento timestamp_ntz, ano_mes string"
)
SILVER_PARTNERS_DDL = (
    "cnpj string, tipo_socio string, nome_socio string, documento_socio string, "
    "codigo_qualificacao_socio string, data_entrada_sociedade date, faixa_etaria string, "
    "pais string, representante_legal string, nome_representante string, "
    "qualificacao_representante string, data_processamento timestamp_ntz, ano_mes string"
)
GOLD_COMPANIES_DDL = (
    "cnpj string, razao_social string, capital_social decimal(18,2), total_socios int, "
    "flag_socio_estrangeiro boolean, doc_alvo boolean, data_analise timestamp_ntz, ano_mes string"
)

# Stored table name -> (DDL, stamp column, snapshot key, comment).
LAYER_TABLES = {
    "bronze.empresas": (BRONZE_COMPANIES_DDL, "data_ingestao",
                        ("cnpj", "data_ingestao", "arquivo", "linha", "recebido_em"),
                        "Company records of each load, typed and whitespace-stripped"),
    "bronze.socios": (BRONZE_PARTNERS_DDL, "data_ingestao",
                      ("cnpj", "documento_socio", "data_ingestao"),
                      "Partner records of each load, cleaned, one per company and masked document"),
    "silver.empresas": (SILVER_COMPANIES_DDL, "data_processamento",
                        ("cnpj", "data_processamento"),
                        "One validated row per company in each snapshot"),
    "silver.socios": (SILVER_PARTNERS_DDL, "data_processamento",
                      ("cnpj", "documento_socio", "data_processamento"),
                      "One row per company and unmasked document in each snapshot"),
    "gold.empresas": (GOLD_COMPANIES_DDL, "data_analise", ("cnpj", "data_analise"),
                      "Partner count, foreign-partner flag and target flag per company"),
    "gold.historico": (GOLD_COMPANIES_DDL, "data_analise", ("cnpj", "data_analise"),
                       "Changes of the gold rows, each stamped with the landing time that caused it"),
    "gold.atualizacoes": (GOLD_COMPANIES_DDL, "data_analise", ("cnpj", "data_analise"),
                          "Gold rows of the companies named by each refresh of the running stream"),
}


# Comments of the published tables and their columns, as users of the registry know them.
TABLE_COMMENTS = {
    "bronze.empresas": "Tabela bronze para armazenamento inicial dos dados de empresas.",
    "bronze.socios": "Tabela bronze para armazenar os dados de sócios das empresas.",
    "silver.empresas": "Tabela silver com dados de empresas tratados e normalizados.",
    "silver.socios": "Tabela Silver para armazenar dados tratados de sócios das empresas.",
    "gold.empresas": "Tabela gold consolidada para análise de dados de empresas.",
}
COLUMN_COMMENTS = {
    "bronze.empresas": {
        "cnpj": "Número único de registro da empresa (CNPJ).",
        "razao_social": "Razão social ou nome empresarial da empresa.",
        "natureza_juridica": "Código que define a natureza jurídica da empresa.",
        "qualificacao_responsavel": "Código que define a qualificação do responsável.",
        "capital_social": "Capital social declarado pela empresa.",
        "cod_porte": "Código que define o porte da empresa.",
        "data_ingestao": "Data e hora em que os dados foram ingeridos na camada bronze.",
    },
    "bronze.socios": {
        "cnpj": "CNPJ da empresa à qual o sócio está vinculado.",
        "tipo_socio": "Tipo do sócio, indicando seu papel na empresa.",
        "nome_socio": "Nome ou razão social do sócio.",
        "documento_socio": "CPF ou CNPJ do sócio (mascarado no arquivo original).",
        "codigo_qualificacao_socio": "Código de qualificação do sócio.",
        "data_entrada_sociedade": "Data em que o sócio entrou na empresa.",
        "faixa_etaria": "Código da faixa etária do sócio.",
        "pais": "País de origem do sócio.",
        "representante_legal": "Nome do representante legal do sócio.",
        "nome_representante": "Nome do representante legal do sócio (se houver).",
        "qualificacao_representante": "Código da qualificação do representante do sócio.",
        "data_ingestao": "Data e hora em que os dados foram ingeridos na camada bronze.",
    },
    "silver.empresas": {
        "cnpj": "Número único de registro da empresa (CNPJ).",
        "razao_social": "Razão social ou nome empresarial da empresa.",
        "natureza_juridica": "Código que define a natureza jurídica da empresa.",
        "capital_social": "Capital social declarado pela empresa.",
        "porte_descricao": "Descrição textual do porte da empresa.",
        "data_processamento": "Data e hora em que os dados foram processados na camada silver.",
    },
    "silver.socios": {
        "cnpj": "CNPJ da empresa à qual o sócio está vinculado.",
        "tipo_socio": "Tipo do sócio, indicando seu papel na empresa.",
        "nome_socio": "Nome ou razão social do sócio.",
        "documento_socio": "CPF ou CNPJ do sócio (normalizado e tratado).",
        "codigo_qualificacao_socio": "Código de qualificação do sócio.",
        "data_entrada_sociedade": "Data em que o sócio entrou na empresa.",
        "faixa_etaria": "Código da faixa etária do sócio.",
        "pais": "País de origem do sócio.",
        "representante_legal": "Nome do representante legal do sócio.",
        "nome_representante": "Nome do representante legal do sócio (se houver).",
        "qualificacao_representante": "Código da qualificação do representante do sócio.",
        "data_processamento": "Data e hora em que os dados foram processados na camada Silver.",
    },
    "gold.empresas": {
        "cnpj": "Número único de registro da empresa (CNPJ).",
        "razao_social": "Razão social ou nome empresarial da empresa.",
        "capital_social": "Capital social declarado pela empresa.",
        "total_socios": "Número total de sócios associados à empresa.",
        "flag_socio_estrangeiro": "True se houver sócio estrangeiro, False caso contrário.",
        "data_analise": "Data e hora em que os dados foram consolidados para análise.",
    },
}

# Columns that are filled in where an insert leaves them out.
COLUMN_DEFAULTS = {
    "bronze.socios": {"data_ingestao": "localtimestamp()"},
}


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a column list in DDL form into a StructType."""
    return T.StructType.fromDDL(ddl)


def _column_definitions(name: str) -> str:
    """Columns of a layer table with their types, defaults and comments."""
    comments, defaults = COLUMN_COMMENTS.get(name, {}), COLUMN_DEFAULTS.get(name, {})
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")
        + (f" COMMENT '{comments[field.name]}'" if field.name in comments else "")
        for field in ddl_schema(LAYER_TABLES[name][0]))


def create_layer_tables(spark: SparkSession, root: str, prefix: str = "",
                        bronze_root: str | None = None) -> list[str]:
    """Declare the three layer schemas and the partitioned tables over ``root``.

    The tables are external Parquet tables partitioned by ``ano_mes``; the jobs write
    to the same folders by path, so the catalog is a convenience for SQL users. Tables and
    columns carry comments, and a partner row inserted into bronze without its stamp gets
    the current time. Declaring tables again keeps them and their rows. ``prefix`` goes
    before the schema names, so that one catalog can hold several warehouses. The bronze tables
    may stand under a root of their own, ``bronze_root``.
    Call :func:`refresh_layer_tables` after a run to register new partitions.
    """
    created = []
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer}")
    for name, (_ddl, _stamp, _key, comment) in LAYER_TABLES.items():
        folder = table_path(bronze_root or root if name.startswith("bronze.") else root, name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({_column_definitions(name)}) USING parquet "
            f"PARTITIONED BY (ano_mes) LOCATION '{folder}' "
            f"COMMENT '{TABLE_COMMENTS.get(name, comment)}'"
        )
        created.append(name)
    spark.sql(REPORT_VIEW_SQL.format(prefix=prefix))
    return created


# The documented report over the latest gold snapshot, for SQL users of the catalog.
REPORT_VIEW_SQL = """
CREATE OR REPLACE VIEW {prefix}gold.relatorio AS
SELECT cnpj, total_socios AS qtde_socios, flag_socio_estrangeiro, doc_alvo, data_analise
FROM {prefix}gold.empresas
WHERE ano_mes = (SELECT max(ano_mes) FROM {prefix}gold.empresas)
  AND data_analise = (SELECT max(data_analise) FROM {prefix}gold.empresas)
"""


def refresh_layer_tables(spark: SparkSession, prefix: str = "") -> None:
    """Register partitions that the jobs added by path since the tables were declared.
    Tables that no job has written yet have none."""
    from registrolake.sources.tables import path_exists

    for name in (f"{prefix}{name}" for name in LAYER_TABLES):
        if not spark.catalog.tableExists(name):
            continue
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        if path_exists(spark, location["data_type"]):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Type, comment and number of nulls of every commented column of the declared tables."""
    rows = []
    for name in COLUMN_COMMENTS:
        table = spark.table(f"{prefix}{name}")
        documented = [f for f in table.schema if "comment" in f.metadata]
        nulls = table.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name)
                            for f in documented]).first()
        rows += [(name, f.name, f.dataType.simpleString(), f.metadata["comment"], nulls[f.name])
                 for f in documented]
    return spark.createDataFrame(rows, "tabela string, coluna string, tipo string, "
                                       "comentario string, nulos bigint")


def table_path(root: str, name: str) -> str:
    """Folder of a stored layer table: ``root/layer/table``."""
    layer, table = name.split(".")
    return f"{root.rstrip('/')}/{layer}/{table}"
