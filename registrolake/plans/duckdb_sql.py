"""The jobs' results written as DuckDB SQL over the landing tables.

These statements state, independently of the Spark code, what each job returns; the
tests run them in DuckDB with the landing tables registered as views under their own
names and compare. Line splitting (read_delimited and the jobs over landed lines) has
no SQL form here and is tested against Python's csv module instead.

The helpers build SQL text; the module-level ``*_SQL`` constants are the statements.
"""

from __future__ import annotations

from registrolake.functions.codes import DOMESTIC_COUNTRIES, SIZE_LABELS, UNKNOWN_SIZE
from registrolake.functions.text import LATIN1_WHITESPACE, NULL_TOKENS

RUN_TS = "TIMESTAMP '2026-01-01 00:00:00'"
NEXT_RUN_TS = "TIMESTAMP '2026-02-01 00:00:00'"
STORED_UNTIL = "TIMESTAMP '2025-06-30 23:59:59'"
AS_OF = "TIMESTAMP '2025-07-15 00:00:00'"
OLD_SNAPSHOT = "TIMESTAMP '2025-12-02 03:00:00'"
EMPTY_BEFORE = "TIMESTAMP '2024-01-01 00:00:00'"

PARTNER_FIELDS = ("cnpj", "tipo_socio", "nome_socio", "documento_socio",
                  "codigo_qualificacao_socio", "data_entrada_sociedade", "faixa_etaria", "pais",
                  "representante_legal", "nome_representante", "qualificacao_representante")
POS = "arquivo, linha, recebido_em"
FILE_ORDER_SQL = "recebido_em NULLS FIRST, arquivo NULLS FIRST, linha NULLS FIRST"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)
_WS = " || ".join(f"chr({ord(ch)})" for ch in LATIN1_WHITESPACE)
_DOMESTIC = ", ".join(_quote(c) for c in DOMESTIC_COUNTRIES)


def nt(c: str) -> str:
    """Null tokens."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def ws(c: str) -> str:
    """Strip Latin-1 whitespace at both ends."""
    return f"trim({c}, {_WS})"


def pa(c: str) -> str:
    """Printable ASCII, then trim spaces."""
    return f"trim(regexp_replace({c}, '[^\\x20-\\x7E]', '', 'g'))"


def sm(c: str) -> str:
    """Printable ASCII, delete '*', then trim spaces."""
    return f"trim(replace(regexp_replace({c}, '[^\\x20-\\x7E]', '', 'g'), '*', ''))"


def ymd(c: str) -> str:
    """A yyyyMMdd date, or NULL."""
    d = f"try_strptime({c}, '%Y%m%d')::DATE"
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') AND strftime({d}, '%Y%m%d') = {c} "
            f"THEN {d} END)")


def size_label(c: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in SIZE_LABELS.items())
    return f"(CASE {c} {whens} ELSE {_quote(UNKNOWN_SIZE)} END)"


def foreign(c: str) -> str:
    return f"({c} NOT IN ({_DOMESTIC}))"


def month(ts: str) -> str:
    return f"strftime({ts}, '%Y_%m')"


def bronze_companies(src: str = "empresas_brutas", stamp: str = RUN_TS,
                     where: str = "TRUE") -> str:
    return f"""
SELECT {ws(nt('cnpj'))} AS cnpj, {ws(nt('razao_social'))} AS razao_social,
       CAST({ws(nt('natureza_juridica'))} AS INTEGER) AS natureza_juridica,
       CAST({ws(nt('qualificacao_responsavel'))} AS INTEGER) AS qualificacao_responsavel,
       CAST(replace({ws(nt('capital_social'))}, ',', '.') AS DECIMAL(18,2)) AS capital_social,
       {ws(nt('cod_porte'))} AS cod_porte,
       {stamp} AS data_ingestao, {month(stamp)} AS ano_mes, {POS}
FROM {src} WHERE {where}"""


def clean_partners(src: str = "socios_brutos", stamp: str = RUN_TS, where: str = "TRUE") -> str:
    fields = ", ".join(
        f"{ymd(nt(c)) if c == 'data_entrada_sociedade' else pa(nt(c))} AS {c}"
        for c in PARTNER_FIELDS)
    return f"SELECT {fields}, {stamp} AS data_ingestao, {month(stamp)} AS ano_mes, {POS} " \
           f"FROM {src} WHERE {where}"


def bronze_partners(src: str = "socios_brutos", stamp: str = RUN_TS, where: str = "TRUE",
                    order: str = FILE_ORDER_SQL) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cnpj, documento_socio, data_ingestao
                               ORDER BY {order}) AS rn
  FROM ({clean_partners(src, stamp, where)})) WHERE rn = 1"""


def _order(direction: str) -> str:
    nulls = "NULLS FIRST" if direction == "ASC" else "NULLS LAST"
    return ", ".join(f"{c} {direction} {nulls}"
                     for c in ("data_ingestao", "recebido_em", "arquivo", "linha"))


def silver_companies(bronze: str, as_of: str = RUN_TS, keep: str = "first") -> str:
    direction = "ASC" if keep == "first" else "DESC"
    return f"""
SELECT cnpj, razao_social, natureza_juridica,
       CAST(COALESCE(capital_social, 0) AS DECIMAL(18,2)) AS capital_social,
       {size_label('cod_porte')} AS porte_descricao, cod_porte,
       {as_of} AS data_processamento, {month(as_of)} AS ano_mes
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY {_order(direction)}) AS rn
      FROM {bronze}
      WHERE data_ingestao <= {as_of} AND cnpj IS NOT NULL AND razao_social IS NOT NULL
        AND natureza_juridica IS NOT NULL) WHERE rn = 1"""


def unmasked_partners(bronze: str, as_of: str = RUN_TS) -> str:
    fields = ", ".join(sm(c) + f" AS {c}" if c in ("documento_socio", "pais") else c
                       for c in PARTNER_FIELDS)
    return f"""
SELECT {fields}, data_ingestao, {POS} FROM {bronze}
WHERE data_ingestao <= {as_of} AND cnpj IS NOT NULL AND nome_socio IS NOT NULL
  AND documento_socio IS NOT NULL"""


def silver_partners(bronze: str, as_of: str = RUN_TS) -> str:
    fields = ", ".join(PARTNER_FIELDS)
    return f"""
SELECT {fields}, {as_of} AS data_processamento, {month(as_of)} AS ano_mes
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj, documento_socio
                                   ORDER BY {_order('ASC')}) AS rn
      FROM ({unmasked_partners(bronze, as_of)})) WHERE rn = 1"""


def gold_companies(sc: str, sp: str, ts: str = RUN_TS) -> str:
    return f"""
SELECT c.cnpj, c.razao_social, c.capital_social,
       CAST(COALESCE(p.n, 0) AS INTEGER) AS total_socios,
       COALESCE(p.f, FALSE) AS flag_socio_estrangeiro,
       COALESCE(c.cod_porte = '03' AND COALESCE(p.n, 0) > 1, FALSE) AS doc_alvo,
       {ts} AS data_analise, {month(ts)} AS ano_mes
FROM {sc} c LEFT JOIN (SELECT cnpj, count(*) AS n, bool_or({foreign('pais')}) AS f
                       FROM {sp} GROUP BY cnpj) p ON c.cnpj = p.cnpj"""


def standard_run(stamp: str = RUN_TS) -> str:
    """CTEs bc, bp, sc, sp, gold of one run over one load of each raw table."""
    return f"""WITH bc AS ({bronze_companies(stamp=stamp)}),
bp AS ({bronze_partners(stamp=stamp)}),
sc AS ({silver_companies('bc', stamp)}),
sp AS ({silver_partners('bp', stamp)}),
gold AS ({gold_companies('sc', 'sp', stamp)})
"""


def replay_loads() -> str:
    """CTEs rbc, rbp: bronze rows of the replayed schedule, each stamped with the first
    distinct run at or after its landing; rows no run reaches are never loaded."""
    def loaded(src: str) -> str:
        return (f"(SELECT t.*, (SELECT min(run_ts) FROM execucoes e WHERE e.run_ts >= t.recebido_em)"
                f" AS load_ts FROM {src} t)")
    return f"""WITH rc AS {loaded('empresas_brutas')}, rp AS {loaded('socios_brutos')},
rbc AS ({bronze_companies('rc', 'load_ts', 'load_ts IS NOT NULL')}),
rbp AS ({bronze_partners('rp', 'load_ts', 'load_ts IS NOT NULL')})
"""


def replay_gold(ts: str, suffix: str) -> str:
    return f""", rsc{suffix} AS ({silver_companies('rbc', ts)}),
rsp{suffix} AS ({silver_partners('rbp', ts)}),
rgold{suffix} AS ({gold_companies(f'rsc{suffix}', f'rsp{suffix}', ts)})
"""


POSITION = "arquivo, linha, recebido_em"
STAGE_TABLES = ("bronze.empresas", "bronze.socios", "silver.empresas", "silver.socios",
                "gold.empresas")

NULL_TOKENS_SQL = ("SELECT " + POSITION + ", "
                   + ", ".join(f"{nt(c)} AS {c}" for c in PARTNER_FIELDS) + " FROM socios_brutos")
STRIP_WHITESPACE_SQL = (f"SELECT {POSITION}, {ws('cnpj')} AS cnpj, {ws('razao_social')} AS "
                        f"razao_social, {ws('cod_porte')} AS cod_porte FROM empresas_brutas")
PRINTABLE_ASCII_SQL = (f"SELECT {POSITION}, {pa('nome_socio')} AS nome_socio, {pa('pais')} AS pais, "
                       f"{pa('nome_representante')} AS nome_representante FROM socios_brutos")
STRIP_MASK_SQL = (f"SELECT {POSITION}, {sm('documento_socio')} AS documento_socio, "
                  f"{sm('pais')} AS pais FROM socios_brutos")
PARSE_DECIMAL_COMMA_SQL = (f"SELECT {POSITION}, CAST(replace({ws(nt('capital_social'))}, ',', '.') "
                           f"AS DECIMAL(18,2)) AS capital_social FROM empresas_brutas")
PARSE_DATE_OR_NULL_SQL = (f"SELECT {POSITION}, {ymd(nt('data_entrada_sociedade'))} AS "
                          f"data_entrada_sociedade FROM socios_brutos")
PARSE_INT_CODE_SQL = (f"SELECT {POSITION}, CAST({ws(nt('natureza_juridica'))} AS INTEGER) AS "
                      f"natureza_juridica, CAST({ws(nt('qualificacao_responsavel'))} AS INTEGER) AS "
                      f"qualificacao_responsavel FROM empresas_brutas")
DECODE_SIZE_SQL = (f"SELECT cod_porte, {size_label('cod_porte')} AS porte_descricao FROM "
                   f"(SELECT DISTINCT {ws(nt('cod_porte'))} AS cod_porte FROM empresas_brutas)")
MONTH_BUCKET_SQL = ("SELECT execucao_id, strftime(run_ts, '%Y_%m') AS ano_mes, "
                    "CAST(date_trunc('month', run_ts) AS TIMESTAMP) AS inicio, "
                    "CAST(date_trunc('month', run_ts) + INTERVAL 1 MONTH AS TIMESTAMP) AS fim "
                    "FROM execucoes")
STAMP_RUN_SQL = f"SELECT {POSITION}, {RUN_TS} AS data_ingestao FROM empresas_brutas"

BRONZE_COMPANIES_SQL = standard_run() + "SELECT * FROM bc"
BRONZE_PARTNERS_SQL = standard_run() + "SELECT * FROM bp"
SILVER_COMPANIES_SQL = standard_run() + "SELECT * FROM sc"
SILVER_PARTNERS_SQL = standard_run() + "SELECT * FROM sp"
GOLD_COMPANIES_SQL = standard_run() + "SELECT * FROM gold"
REGISTRY_REPORT_SQL = standard_run() + (
    "SELECT cnpj, total_socios AS qtde_socios, flag_socio_estrangeiro, doc_alvo FROM gold")
SILVER_COMPANIES_KEEP_LAST_SQL = standard_run() + (
    "SELECT * FROM (" + silver_companies("bc", RUN_TS, keep="last") + ")")
PROJECT_COLUMNS_SQL = standard_run() + (
    f"SELECT cnpj, razao_social, natureza_juridica, capital_social, cod_porte, {POSITION} FROM bc")
FILL_DEFAULTS_SQL = standard_run() + (
    f"SELECT {POSITION}, CAST(COALESCE(capital_social, 0) AS DECIMAL(18,2)) AS capital_social FROM bc")
REQUIRE_FIELDS_SQL = standard_run() + f"""
SELECT 'empresas' AS tabela, cnpj, {POSITION} FROM bc
WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
UNION ALL
SELECT 'socios' AS tabela, cnpj, {POSITION} FROM bp
WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL"""
REQUIRED_FIELD_REJECTS_SQL = standard_run() + f"""
SELECT 'empresas' AS tabela, cnpj, {POSITION},
       CASE WHEN cnpj IS NULL THEN 'cnpj' WHEN razao_social IS NULL THEN 'razao_social'
            ELSE 'natureza_juridica' END AS campo
FROM bc WHERE cnpj IS NULL OR razao_social IS NULL OR natureza_juridica IS NULL
UNION ALL
SELECT 'socios' AS tabela, cnpj, {POSITION},
       CASE WHEN cnpj IS NULL THEN 'cnpj' WHEN nome_socio IS NULL THEN 'nome_socio'
            ELSE 'documento_socio' END AS campo
FROM bp WHERE cnpj IS NULL OR nome_socio IS NULL OR documento_socio IS NULL"""
IS_FOREIGN_SQL = standard_run() + (
    f"SELECT pais, {foreign('pais')} AS estrangeiro FROM (SELECT DISTINCT pais FROM sp)")
IS_TARGET_SQL = standard_run() + """
SELECT s.cnpj, s.cod_porte, g.total_socios, g.doc_alvo FROM sc s JOIN gold g ON s.cnpj = g.cnpj"""
ATTACH_PARTNERS_SQL = standard_run() + """
SELECT c.cnpj, c.razao_social, c.cod_porte, p.documento_socio, p.nome_socio, p.pais
FROM sc c LEFT JOIN sp p ON c.cnpj = p.cnpj"""
GROUP_BY_COMPANY_SQL = standard_run() + """
SELECT c.cnpj, c.razao_social, c.capital_social, count(*) AS linhas
FROM sc c LEFT JOIN sp p ON c.cnpj = p.cnpj GROUP BY c.cnpj, c.razao_social, c.capital_social"""
COUNT_PARTNERS_SQL = standard_run() + "SELECT cnpj, total_socios FROM gold"
ANY_FOREIGN_SQL = standard_run() + f"""
SELECT c.cnpj, bool_or({foreign('p.pais')}) AS algum_estrangeiro
FROM sc c LEFT JOIN sp p ON c.cnpj = p.cnpj GROUP BY c.cnpj"""
DEDUP_KEEP_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {ws('cnpj')} AS cnpj, razao_social, natureza_juridica, qualificacao_responsavel,
         capital_social, cod_porte, ente_federativo, {POSITION},
         row_number() OVER (PARTITION BY {ws('cnpj')} ORDER BY {FILE_ORDER_SQL}) AS rn
  FROM empresas_brutas) WHERE rn = 1"""
ORPHAN_PARTNERS_SQL = standard_run() + """
SELECT cnpj, count(*) AS socios FROM sp WHERE cnpj NOT IN (SELECT cnpj FROM sc) GROUP BY cnpj"""
COMPANIES_WITHOUT_PARTNERS_SQL = standard_run() + """
SELECT s.cnpj, s.razao_social, s.capital_social, s.porte_descricao
FROM gold g JOIN sc s ON g.cnpj = s.cnpj WHERE g.total_socios = 0"""
FOREIGN_PARTNER_COMPANIES_SQL = standard_run() + f"""
SELECT p.cnpj, CAST(count(*) AS INTEGER) AS socios_estrangeiros,
       list_sort(list(DISTINCT p.pais)) AS paises
FROM sp p WHERE {foreign('p.pais')} AND p.cnpj IN (SELECT cnpj FROM sc) GROUP BY p.cnpj"""
TARGET_COMPANIES_SQL = standard_run() + """
SELECT cnpj, razao_social, capital_social, total_socios, flag_socio_estrangeiro
FROM gold WHERE doc_alvo"""
DOCUMENT_MERGE_COLLISIONS_SQL = standard_run() + f"""
SELECT cnpj, documento_socio, count(*) AS linhas, count(DISTINCT nome_socio) AS nomes
FROM ({unmasked_partners('bp')}) GROUP BY cnpj, documento_socio HAVING count(*) > 1"""
COMPANY_CORRECTIONS_SQL = standard_run() + """
SELECT cnpj, count(DISTINCT row(razao_social, natureza_juridica, capital_social, cod_porte))
         AS versoes,
       first(razao_social ORDER BY data_ingestao, recebido_em, arquivo, linha) AS nome_mantido,
       first(razao_social ORDER BY data_ingestao DESC, recebido_em DESC, arquivo DESC,
             linha DESC) AS nome_ultimo
FROM bc WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
GROUP BY cnpj
HAVING count(DISTINCT row(razao_social, natureza_juridica, capital_social, cod_porte)) >= 2"""
APPEND_CHECKED_SQL = standard_run() + """
SELECT 'bronze.empresas' AS tabela, 'cnpj_nulo' AS regra,
       CAST(count(*) FILTER (WHERE cnpj IS NULL) AS BIGINT) AS violacoes FROM bc
UNION ALL SELECT 'bronze.empresas', 'data_ingestao_nula',
       CAST(count(*) FILTER (WHERE data_ingestao IS NULL) AS BIGINT) FROM bc
UNION ALL SELECT 'bronze.empresas', 'chave_repetida', CAST((SELECT count(*) FROM bc) -
       (SELECT count(*) FROM (SELECT DISTINCT cnpj, data_ingestao, arquivo, linha, recebido_em
                              FROM bc)) AS BIGINT)
UNION ALL SELECT 'bronze.socios', 'cnpj_nulo',
       CAST(count(*) FILTER (WHERE cnpj IS NULL) AS BIGINT) FROM bp
UNION ALL SELECT 'bronze.socios', 'data_ingestao_nula',
       CAST(count(*) FILTER (WHERE data_ingestao IS NULL) AS BIGINT) FROM bp
UNION ALL SELECT 'bronze.socios', 'chave_repetida', CAST((SELECT count(*) FROM bp) -
       (SELECT count(*) FROM (SELECT DISTINCT cnpj, documento_socio, data_ingestao FROM bp))
       AS BIGINT)"""
STAGE_COUNTS_SQL = standard_run() + """
SELECT 'bronze.empresas' AS etapa, (SELECT count(*) FROM empresas_brutas) AS linhas_lidas,
       (SELECT count(*) FROM bc) AS linhas_gravadas
UNION ALL SELECT 'bronze.socios', (SELECT count(*) FROM socios_brutos), (SELECT count(*) FROM bp)
UNION ALL SELECT 'silver.empresas', (SELECT count(*) FROM bc), (SELECT count(*) FROM sc)
UNION ALL SELECT 'silver.socios', (SELECT count(*) FROM bp), (SELECT count(*) FROM sp)
UNION ALL SELECT 'gold.empresas', (SELECT count(*) FROM sc), (SELECT count(*) FROM gold)"""
RERUN_SAME_RUN_TS_SQL = standard_run() + """
SELECT 'bronze.empresas' AS tabela, (SELECT count(*) FROM bc) AS linhas_antes,
       (SELECT count(*) FROM bc) AS linhas_depois
UNION ALL SELECT 'bronze.socios', (SELECT count(*) FROM bp), (SELECT count(*) FROM bp)
UNION ALL SELECT 'silver.empresas', (SELECT count(*) FROM sc), (SELECT count(*) FROM sc)
UNION ALL SELECT 'silver.socios', (SELECT count(*) FROM sp), (SELECT count(*) FROM sp)
UNION ALL SELECT 'gold.empresas', (SELECT count(*) FROM gold), (SELECT count(*) FROM gold)"""
REPEAT_RUN_LATER_TS_SQL = standard_run() + """
SELECT 'bronze.empresas' AS tabela, 2 * (SELECT count(*) FROM bc) AS linhas_total, TRUE AS igual
UNION ALL SELECT 'bronze.socios', 2 * (SELECT count(*) FROM bp), TRUE
UNION ALL SELECT 'silver.empresas', 2 * (SELECT count(*) FROM sc), TRUE
UNION ALL SELECT 'silver.socios', 2 * (SELECT count(*) FROM sp), TRUE
UNION ALL SELECT 'gold.empresas', 2 * (SELECT count(*) FROM gold), TRUE"""
SKIP_IF_EMPTY_SQL = f"""
SELECT tabela, CAST(count(*) FILTER (WHERE recebido_em < {EMPTY_BEFORE}) AS BIGINT)
         AS linhas_gravadas, FALSE AS particao_criada
FROM (SELECT 'silver.empresas' AS tabela, recebido_em FROM empresas_brutas
      UNION ALL SELECT 'silver.socios', recebido_em FROM socios_brutos
      UNION ALL SELECT 'gold.empresas', recebido_em FROM empresas_brutas) GROUP BY tabela"""
APPEND_IF_ABSENT_SQL = f"""
WITH cleaned AS ({clean_partners()}),
stored AS (SELECT DISTINCT cnpj, documento_socio FROM cleaned WHERE recebido_em <= {STORED_UNTIL}),
firsts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY {FILE_ORDER_SQL}) AS rn
  FROM cleaned) WHERE rn = 1)
SELECT {', '.join(PARTNER_FIELDS)}, {POSITION} FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.cnpj IS NOT DISTINCT FROM f.cnpj
                  AND s.documento_socio IS NOT DISTINCT FROM f.documento_socio)"""
LATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT 'empresas' AS tabela, arquivo, recebido_em, count(*) AS linhas FROM empresas_brutas
  GROUP BY arquivo, recebido_em
  UNION ALL
  SELECT 'socios', arquivo, recebido_em, count(*) FROM socios_brutos GROUP BY arquivo, recebido_em),
d2 AS (
  SELECT d.*,
         CASE WHEN regexp_matches(arquivo, '\\.D[0-9]{4}')
              THEN '20' || regexp_extract(arquivo, '\\.D([0-9]{2})([0-9]{2})', 1) || '_' ||
                   regexp_extract(arquivo, '\\.D([0-9]{2})([0-9]{2})', 2) END AS mes_lote,
         (SELECT e.execucao_id FROM execucoes e WHERE e.run_ts >= d.recebido_em
          ORDER BY e.run_ts, e.execucao_id LIMIT 1) AS execucao_id
  FROM d)
SELECT d2.tabela, d2.arquivo, d2.recebido_em, d2.mes_lote, d2.execucao_id, d2.linhas
FROM d2 LEFT JOIN execucoes e ON d2.execucao_id = e.execucao_id
WHERE d2.execucao_id IS NULL
   OR (year(e.run_ts) * 12 + month(e.run_ts))
      - (CAST(substr(d2.mes_lote, 1, 4) AS INTEGER) * 12 + CAST(substr(d2.mes_lote, 6, 2) AS INTEGER)) > 1"""
REPLAY_RUN_SCHEDULE_SQL = replay_loads() + replay_gold(RUN_TS, "") + "SELECT * FROM rgold"
READ_LAYER_SQL = replay_loads() + replay_gold(
    f"(SELECT max(run_ts) FROM execucoes WHERE run_ts <= {AS_OF})", "") + \
    "SELECT cnpj, razao_social, capital_social, cod_porte, data_processamento FROM rsc"
APPEND_MONTHLY_SQL = replay_loads() + """
SELECT strftime(r.run_ts, '%Y_%m') AS ano_mes, r.run_ts AS data_processamento,
       count(DISTINCT b.cnpj) AS linhas
FROM (SELECT DISTINCT run_ts FROM execucoes) r
JOIN rbc b ON b.data_ingestao <= r.run_ts
WHERE b.cnpj IS NOT NULL AND b.razao_social IS NOT NULL AND b.natureza_juridica IS NOT NULL
GROUP BY r.run_ts"""
GOLD_SNAPSHOT_CHANGES_SQL = replay_loads() + replay_gold(OLD_SNAPSHOT, "_old") + \
    replay_gold(RUN_TS, "_new") + """
SELECT COALESCE(n.cnpj, o.cnpj) AS cnpj,
       CASE WHEN o.cnpj IS NULL THEN 'nova' WHEN n.cnpj IS NULL THEN 'removida'
            ELSE 'alterada' END AS mudanca,
       o.total_socios AS total_antes, n.total_socios AS total_depois
FROM rgold_old o FULL OUTER JOIN rgold_new n ON o.cnpj = n.cnpj
WHERE o.cnpj IS NULL OR n.cnpj IS NULL
   OR o.razao_social IS DISTINCT FROM n.razao_social
   OR o.capital_social IS DISTINCT FROM n.capital_social
   OR o.total_socios IS DISTINCT FROM n.total_socios
   OR o.flag_socio_estrangeiro IS DISTINCT FROM n.flag_socio_estrangeiro
   OR o.doc_alvo IS DISTINCT FROM n.doc_alvo"""
WRITE_DATABASE_SQL = GOLD_COMPANIES_SQL
READ_DATABASE_SQL = standard_run() + (
    "SELECT cnpj, razao_social, natureza_juridica, capital_social, cod_porte, data_ingestao, "
    f"{POSITION} FROM bc")


def _streamed() -> str:
    return f"""WITH bc AS ({bronze_companies(stamp='recebido_em')}),
bp AS ({bronze_partners(stamp='recebido_em')}),
sc AS ({silver_companies('bc', RUN_TS)}),
sp AS ({silver_partners('bp', RUN_TS)}),
gold AS ({gold_companies('sc', 'sp', RUN_TS)})
"""


STREAMING_BRONZE_COMPANIES_SQL = _streamed() + "SELECT * FROM bc"
STREAMING_BRONZE_PARTNERS_SQL = _streamed() + "SELECT * EXCLUDE (recebido_em) FROM bp"
STREAMING_REGISTRY_REPORT_SQL = _streamed() + (
    "SELECT cnpj, total_socios AS qtde_socios, flag_socio_estrangeiro, doc_alvo FROM gold")

# Every gold snapshot, one per landing time, and of each company the rows that differ from
# its row in the snapshot before.
STREAMING_REPORT_HISTORY_SQL = _streamed() + f""", times AS (
  SELECT recebido_em AS t FROM empresas_brutas UNION SELECT recebido_em FROM socios_brutos),
companies AS (
  SELECT t, cnpj, razao_social, CAST(COALESCE(capital_social, 0) AS DECIMAL(18,2)) AS capital_social,
         cod_porte
  FROM times JOIN bc ON data_ingestao <= t
  WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, cnpj ORDER BY {_order('ASC')}) = 1),
partners AS (
  SELECT t, cnpj, pais FROM times JOIN ({unmasked_partners('bp', "TIMESTAMP '9999-12-31'")})
    ON data_ingestao <= t
  QUALIFY row_number() OVER (PARTITION BY t, cnpj, documento_socio ORDER BY {_order('ASC')}) = 1),
snapshots AS (
  SELECT c.cnpj, c.razao_social, c.capital_social, CAST(count(p.t) AS INTEGER) AS total_socios,
         COALESCE(bool_or({foreign('p.pais')}), FALSE) AS flag_socio_estrangeiro,
         COALESCE(c.cod_porte = '03' AND count(p.t) > 1, FALSE) AS doc_alvo, c.t AS data_analise,
         {month('c.t')} AS ano_mes
  FROM companies c LEFT JOIN partners p ON c.cnpj = p.cnpj AND c.t = p.t
  GROUP BY c.cnpj, c.razao_social, c.capital_social, c.cod_porte, c.t)
SELECT * FROM snapshots
QUALIFY row(razao_social, capital_social, total_socios, flag_socio_estrangeiro, doc_alvo)
  IS DISTINCT FROM lag(row(razao_social, capital_social, total_socios, flag_socio_estrangeiro,
                           doc_alvo)) OVER (PARTITION BY cnpj ORDER BY data_analise)"""

SIZE_SUMMARY_SQL = standard_run() + """
SELECT s.porte_descricao, count(*) AS empresas, CAST(sum(g.total_socios) AS BIGINT) AS socios,
       count(*) FILTER (WHERE g.flag_socio_estrangeiro) AS com_estrangeiro,
       count(*) FILTER (WHERE g.doc_alvo) AS alvos,
       CAST(sum(g.capital_social) AS DECIMAL(28,2)) AS capital_total
FROM gold g JOIN sc s ON g.cnpj = s.cnpj GROUP BY s.porte_descricao"""
PARTNER_AGE_PROFILE_SQL = standard_run() + """
SELECT c.porte_descricao, p.faixa_etaria, count(*) AS socios, count(DISTINCT p.cnpj) AS empresas
FROM sp p JOIN sc c ON p.cnpj = c.cnpj GROUP BY c.porte_descricao, p.faixa_etaria"""
DELIVERY_AUDIT_SQL = standard_run() + """
SELECT 'empresas' AS tabela, r.arquivo, r.recebido_em, r.linhas_brutas,
       COALESCE(b.n, 0) AS linhas_bronze
FROM (SELECT arquivo, recebido_em, count(*) AS linhas_brutas FROM empresas_brutas
      GROUP BY arquivo, recebido_em) r
LEFT JOIN (SELECT arquivo, recebido_em, count(*) AS n FROM bc GROUP BY arquivo, recebido_em) b
  ON r.arquivo = b.arquivo AND r.recebido_em = b.recebido_em
UNION ALL
SELECT 'socios', r.arquivo, r.recebido_em, r.linhas_brutas, COALESCE(b.n, 0)
FROM (SELECT arquivo, recebido_em, count(*) AS linhas_brutas FROM socios_brutos
      GROUP BY arquivo, recebido_em) r
LEFT JOIN (SELECT arquivo, recebido_em, count(*) AS n FROM bp GROUP BY arquivo, recebido_em) b
  ON r.arquivo = b.arquivo AND r.recebido_em = b.recebido_em"""

# Shares are compared per row with those of all earlier months of the table.
RELEASE_DRIFT_SQL = f"""WITH landed AS (
  SELECT 'empresas' AS tabela, '20' || regexp_extract(arquivo, '\\.D([0-9]{{2}})([0-9]{{2}})', 1) || '_'
         || regexp_extract(arquivo, '\\.D([0-9]{{2}})([0-9]{{2}})', 2) AS mes_lote, campo, valor
  FROM empresas_brutas UNPIVOT INCLUDE NULLS (
    valor FOR campo IN (COLUMNS(* EXCLUDE (arquivo, linha, recebido_em))))
  UNION ALL
  SELECT 'socios', '20' || regexp_extract(arquivo, '\\.D([0-9]{{2}})([0-9]{{2}})', 1) || '_'
         || regexp_extract(arquivo, '\\.D([0-9]{{2}})([0-9]{{2}})', 2), campo, valor
  FROM socios_brutos UNPIVOT INCLUDE NULLS (
    valor FOR campo IN (COLUMNS(* EXCLUDE (arquivo, linha, recebido_em))))),
profile AS (
  SELECT tabela, mes_lote, campo, count(*) AS linhas, count(*) - count({nt('valor')}) AS ausentes,
         count(DISTINCT {nt('valor')}) AS distintos
  FROM landed WHERE mes_lote <> '20_' GROUP BY ALL)
SELECT p.*, COALESCE((SELECT p.ausentes * sum(e.linhas) > 2 * sum(e.ausentes) * p.linhas FROM profile e
                      WHERE e.tabela = p.tabela AND e.campo = p.campo AND e.mes_lote < p.mes_lote),
                     FALSE) AS alerta
FROM profile p"""

# Every version at every run at which it is valid.
REGISTRY_TIMELINE_SQL = standard_run() + f""", listed AS (
  SELECT * FROM bc WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cnpj, recebido_em ORDER BY arquivo DESC, linha DESC) = 1),
versions AS (
  SELECT cnpj, recebido_em AS de, lead(recebido_em) OVER (PARTITION BY cnpj ORDER BY recebido_em) AS ate,
         {size_label('cod_porte')} AS porte, COALESCE(capital_social, 0) AS capital FROM listed),
runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS antes
         FROM (SELECT DISTINCT run_ts FROM execucoes)),
valid AS (SELECT r.*, v.* FROM runs r JOIN versions v ON v.de <= run_ts AND (v.ate IS NULL OR v.ate > run_ts))
SELECT n.run_ts, n.porte AS porte_descricao, count(*) AS empresas,
       CAST(sum(n.capital) AS DECIMAL(28,2)) AS capital_total,
       count(*) FILTER (WHERE o.cnpj IS NULL) AS novas, count(*) FILTER (WHERE o.porte <> n.porte) AS migradas
FROM valid n LEFT JOIN valid o ON o.cnpj = n.cnpj AND o.run_ts = n.antes GROUP BY n.run_ts, n.porte"""

CAPITAL_OUTLIERS_SQL = standard_run() + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY natureza_juridica, porte_descricao ORDER BY capital_social) AS k,
         count(*) OVER (PARTITION BY natureza_juridica, porte_descricao) AS pares
  FROM sc WHERE capital_social > 0),
medians AS (SELECT natureza_juridica, porte_descricao, capital_social AS mediana_pares
            FROM ranked WHERE k = (pares + 1) // 2)
SELECT cnpj, natureza_juridica, porte_descricao, capital_social, mediana_pares, pares
FROM ranked JOIN medians USING (natureza_juridica, porte_descricao)
WHERE capital_social > 100 * mediana_pares"""

_LINKS = standard_run().replace("WITH ", "WITH RECURSIVE ", 1) + """, links AS (
  SELECT DISTINCT p.cnpj AS a, b.cnpj AS b FROM sp p JOIN sc a ON a.cnpj = p.cnpj
  JOIN sc b ON regexp_full_match(p.documento_socio, '[0-9]{14}') AND b.cnpj = substr(p.documento_socio, 1, 8)
  WHERE a.cnpj <> b.cnpj),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
"""
CIRCULAR_OWNERSHIP_SQL = _LINKS + """
SELECT x.a AS cnpj, min(x.b) AS circulo, count(*) AS empresas
FROM reach x JOIN reach y ON x.b = y.a AND y.b = x.a GROUP BY x.a HAVING count(*) > 1"""
# All ways of up to 60 links, which is more than the tables hold.
ULTIMATE_OWNERS_SQL = _LINKS + """, ways AS (
  SELECT cnpj AS a, cnpj AS b, 0 AS passos FROM sc
  UNION SELECT w.a, l.b, passos + 1 FROM ways w JOIN links l ON w.b = l.a WHERE passos < 60)
SELECT w.a AS cnpj, p.cnpj AS cnpj_final, p.documento_socio, p.nome_socio, CAST(min(passos) AS INTEGER) AS passos
FROM ways w JOIN sp p ON p.cnpj = w.b
WHERE NOT COALESCE(regexp_full_match(p.documento_socio, '[0-9]{14}')
                   AND substr(p.documento_socio, 1, 8) IN (SELECT cnpj FROM sc), FALSE)
GROUP BY ALL"""

SAME_PERSON_SQL = standard_run().replace("WITH ", "WITH RECURSIVE ", 1) + """, people AS (
  SELECT cnpj, documento_socio AS doc, cnpj || '/' || documento_socio AS id,
         upper(regexp_replace(nome_socio, ' +', ' ', 'g')) AS name,
         CASE WHEN length(documento_socio) = 6 THEN documento_socio ELSE substr(documento_socio, 4, 6) END AS digits
  FROM sp WHERE tipo_socio = '2' AND regexp_full_match(documento_socio, '[0-9]{6}|[0-9]{11}')),
matches AS (
  SELECT a.id AS a, b.id AS b FROM people a JOIN people b ON a.digits = b.digits
  WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 2
    AND (a.doc = b.doc OR length(a.doc) = 6 OR length(b.doc) = 6)),
reach AS (SELECT id AS a, id AS b FROM people UNION SELECT r.a, m.b FROM reach r JOIN matches m ON r.b = m.a)
SELECT p.cnpj, p.doc AS documento_socio, min(r.b) AS pessoa, count(DISTINCT split_part(r.b, '/', 1)) AS empresas
FROM people p JOIN reach r ON r.a = p.id GROUP BY p.cnpj, p.doc"""

UNPAIRED_DELIVERIES_SQL = """WITH landed AS (
  SELECT DISTINCT 'empresas' AS tabela, arquivo, recebido_em,
         CASE WHEN starts_with(arquivo, 'EMPRESAS') THEN substr(arquivo, 9) END AS membro FROM empresas_brutas
  UNION ALL SELECT DISTINCT 'socios', arquivo, recebido_em,
         CASE WHEN starts_with(arquivo, 'SOCIOS') THEN substr(arquivo, 7) END FROM socios_brutos)
SELECT tabela, arquivo, recebido_em FROM landed a
WHERE recebido_em + INTERVAL 7 DAY < least((SELECT max(recebido_em) FROM empresas_brutas),
                                           (SELECT max(recebido_em) FROM socios_brutos))
  AND (SELECT count(DISTINCT tabela) FROM landed) = 2
  AND NOT EXISTS (SELECT 1 FROM landed b WHERE b.tabela <> a.tabela AND b.membro = a.membro
                  AND b.recebido_em BETWEEN a.recebido_em - INTERVAL 7 DAY AND a.recebido_em + INTERVAL 7 DAY)"""

_TRIPLES = "list_distinct([substr(name, CAST(i AS INTEGER), 3) FOR i IN range(1, length(name) - 1)])"
MATCH_PARTNER_COMPANIES_SQL = standard_run() + f""", asked AS (
  SELECT cnpj, documento_socio, nome_socio, upper(regexp_replace(nome_socio, ' +', ' ', 'g')) AS name FROM bp
  WHERE tipo_socio = '1' AND nome_socio IS NOT NULL
    AND NOT COALESCE(regexp_full_match(documento_socio, '[0-9]{{14}}'), FALSE)),
known AS (SELECT cnpj, upper(regexp_replace({pa('razao_social')}, ' +', ' ', 'g')) AS name FROM sc),
a AS (SELECT DISTINCT name, {_TRIPLES} AS t FROM asked), k AS (SELECT cnpj, {_TRIPLES} AS t FROM known),
pairs AS (SELECT name, cnpj, len(list_intersect(a.t, k.t)) AS n, len(a.t) + len(k.t) - n AS m FROM a, k),
best AS (SELECT name, cnpj, n / m AS semelhanca FROM pairs WHERE m > 0 AND 10 * n >= 7 * m
         QUALIFY row_number() OVER (PARTITION BY name ORDER BY n / m DESC, cnpj) = 1)
SELECT q.cnpj, documento_socio, nome_socio, b.cnpj AS cnpj_candidato, semelhanca
FROM asked q LEFT JOIN best b ON q.name = b.name"""

# Job name -> statement.
STATEMENTS = {
    "null_tokens": NULL_TOKENS_SQL,
    "strip_whitespace": STRIP_WHITESPACE_SQL,
    "printable_ascii": PRINTABLE_ASCII_SQL,
    "strip_mask": STRIP_MASK_SQL,
    "parse_decimal_comma": PARSE_DECIMAL_COMMA_SQL,
    "parse_date_or_null": PARSE_DATE_OR_NULL_SQL,
    "parse_int_code": PARSE_INT_CODE_SQL,
    "decode_size": DECODE_SIZE_SQL,
    "require_fields": REQUIRE_FIELDS_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "read_layer": READ_LAYER_SQL,
    "write_database": WRITE_DATABASE_SQL,
    "read_database": READ_DATABASE_SQL,
    "bronze_companies": BRONZE_COMPANIES_SQL,
    "bronze_partners": BRONZE_PARTNERS_SQL,
    "silver_companies": SILVER_COMPANIES_SQL,
    "silver_partners": SILVER_PARTNERS_SQL,
    "gold_companies": GOLD_COMPANIES_SQL,
    "registry_report": REGISTRY_REPORT_SQL,
    "replay_run_schedule": REPLAY_RUN_SCHEDULE_SQL,
    "rerun_same_run_ts": RERUN_SAME_RUN_TS_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "is_foreign": IS_FOREIGN_SQL,
    "is_target": IS_TARGET_SQL,
    "attach_partners": ATTACH_PARTNERS_SQL,
    "group_by_company": GROUP_BY_COMPANY_SQL,
    "count_partners": COUNT_PARTNERS_SQL,
    "any_foreign": ANY_FOREIGN_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "silver_companies_keep_last": SILVER_COMPANIES_KEEP_LAST_SQL,
    "orphan_partners": ORPHAN_PARTNERS_SQL,
    "companies_without_partners": COMPANIES_WITHOUT_PARTNERS_SQL,
    "foreign_partner_companies": FOREIGN_PARTNER_COMPANIES_SQL,
    "target_companies": TARGET_COMPANIES_SQL,
    "required_field_rejects": REQUIRED_FIELD_REJECTS_SQL,
    "document_merge_collisions": DOCUMENT_MERGE_COLLISIONS_SQL,
    "company_corrections": COMPANY_CORRECTIONS_SQL,
    "gold_snapshot_changes": GOLD_SNAPSHOT_CHANGES_SQL,
    "repeat_run_later_ts": REPEAT_RUN_LATER_TS_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "append_monthly": APPEND_MONTHLY_SQL,
    "append_if_absent": APPEND_IF_ABSENT_SQL,
    "append_checked": APPEND_CHECKED_SQL,
    "skip_if_empty": SKIP_IF_EMPTY_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "month_bucket": MONTH_BUCKET_SQL,
    "stamp_run": STAMP_RUN_SQL,
    "streaming_bronze_companies": STREAMING_BRONZE_COMPANIES_SQL,
    "streaming_bronze_partners": STREAMING_BRONZE_PARTNERS_SQL,
    "streaming_registry_report": STREAMING_REGISTRY_REPORT_SQL,
    "streaming_report_history": STREAMING_REPORT_HISTORY_SQL,
    "size_summary": SIZE_SUMMARY_SQL,
    "partner_age_profile": PARTNER_AGE_PROFILE_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "release_drift": RELEASE_DRIFT_SQL,
    "registry_timeline": REGISTRY_TIMELINE_SQL,
    "capital_outliers": CAPITAL_OUTLIERS_SQL,
    "circular_ownership": CIRCULAR_OWNERSHIP_SQL,
    "ultimate_owners": ULTIMATE_OWNERS_SQL,
    "same_person": SAME_PERSON_SQL,
    "match_partner_companies": MATCH_PARTNER_COMPANIES_SQL,
    "unpaired_deliveries": UNPAIRED_DELIVERIES_SQL,
}
