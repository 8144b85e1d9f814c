"""Landed lines to fields: Latin-1 decoding, delimited splitting, positional layouts.

Everything here is plain Spark SQL expressions, so splitting runs inside whole-stage
code generation on the executors; no Python is involved per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrolake.functions.parse import is_valid_decimal_comma, is_valid_int
from registrolake.functions.text import null_tokens, strip_whitespace
from registrolake.schemas import COMPANY_LAYOUT, PARTNER_LAYOUT

# Member name prefix -> layout of its lines.
MEMBER_LAYOUTS = {
    "EMPRESAS": COMPANY_LAYOUT,
    "SOCIOS": PARTNER_LAYOUT,
}


def _separator_outside_quotes(sep: str, quote: str) -> str:
    # A separator is outside quotes when an even number of quote characters follows it.
    # Possessive quantifiers: a run of non-quote characters is never given back, so a
    # long line with an unbalanced quote cannot make the lookahead backtrack.
    s, q = sep, quote
    return f"{s}(?=(?:[^{q}]*+{q}[^{q}]*+{q})*+[^{q}]*+\\z)"


def decode_latin1(c: Column | str) -> Column:
    """ISO-8859-1 bytes to text: every byte is one character (0x85 is U+0085)."""
    return F.decode(F.col(c) if isinstance(c, str) else c, "ISO-8859-1")


def unquote_field(field: Column, quote: str = '"') -> Column:
    """Strip the enclosing quotes of a quoted field and undouble its inner quotes."""
    body = F.regexp_replace(field, f"^{quote}|{quote}\\z", "")
    return F.when(field.startswith(quote), F.replace(body, F.lit(quote * 2), F.lit(quote))) \
        .otherwise(field)


def split_delimited(text: Column | str, sep: str = ";", quote: str = '"') -> Column:
    """Split a delimited line into an array of its fields.

    The line splits at each ``sep`` outside ``quote`` characters; a quoted field runs
    to its closing quote, a doubled quote inside it is one quote, and a backslash is
    plain data. Fields keep all other characters, and an empty field is ''.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, _separator_outside_quotes(sep, quote), -1)
    return F.transform(parts, lambda x: unquote_field(x, quote))


def read_delimited(lines: DataFrame, content: str = "conteudo", sep: str = ";",
                   quote: str = '"') -> DataFrame:
    """One row per landed line: arquivo, num_linha, campos (its fields) and n_campos."""
    fields = split_delimited(decode_latin1(content), sep, quote)
    return (lines
            .select("arquivo", "num_linha", fields.alias("campos"))
            .withColumn("n_campos", F.size("campos").cast("int")))


def expected_width(member: Column | str) -> Column:
    """Number of fields a member's lines must have, from its name prefix."""
    member = F.col(member) if isinstance(member, str) else member
    width = F.lit(None).cast("int")
    for prefix, layout in MEMBER_LAYOUTS.items():
        width = F.when(member.startswith(prefix), F.lit(len(layout))).otherwise(width)
    return width


def member_width_failures(split: DataFrame, prefix: str | None = None) -> DataFrame:
    """Members holding a line of the wrong width, with the first such line.

    Aggregates per member with a partial (map-side) aggregate, so a member with a
    very large number of lines never lands whole in one task.
    """
    df = split if prefix is None else split.where(F.col("arquivo").startswith(prefix))
    return (df
            .where(F.col("n_campos") != expected_width("arquivo"))
            .groupBy("arquivo")
            .agg(F.min("num_linha").alias("primeira_linha"),
                 F.count(F.lit(1)).alias("linhas_com_largura_errada")))


def apply_layout(split: DataFrame, layout: tuple[str, ...] = COMPANY_LAYOUT,
                 prefix: str = "EMPRESAS") -> tuple[DataFrame, DataFrame]:
    """Name the fields of a member's lines by position.

    Returns ``(rows, rejected)``: ``rows`` has arquivo, num_linha and one text column
    per layout field for every member whose lines all have ``len(layout)`` fields;
    ``rejected`` names each other member and its first line of the wrong width.
    """
    members = split.where(F.col("arquivo").startswith(prefix))
    rejected = (members
                .where(F.col("n_campos") != F.lit(len(layout)))
                .groupBy("arquivo")
                .agg(F.min("num_linha").alias("primeira_linha")))
    accepted = members.join(rejected.select("arquivo"), "arquivo", "left_anti")
    rows = accepted.select(
        "arquivo", "num_linha",
        *[F.col("campos")[i].alias(name) for i, name in enumerate(layout)],
    )
    return rows, rejected


def check_raw_lines(split: DataFrame) -> DataFrame:
    """Every landed line that would make its member's load fail, with the reason.

    ``motivo`` is 'largura' for a line of the wrong width (and then nothing else);
    for company lines of the right width, 'capital_social', 'natureza_juridica' or
    'qualificacao_responsavel' when that field, after null tokens and surrounding
    whitespace, is not a valid number for its column. Decimals beyond the second are
    rounded by the load and never fail.
    """
    width = expected_width("arquivo")
    sized = split.where(width.isNotNull())
    wrong_width = (sized
                   .where(F.col("n_campos") != width)
                   .select("arquivo", "num_linha", F.lit("largura").alias("motivo"), "n_campos"))

    position = {name: i for i, name in enumerate(COMPANY_LAYOUT)}

    def field(name: str) -> Column:
        return strip_whitespace(null_tokens(F.col("campos")[position[name]]))

    checks = F.array(
        F.when(~is_valid_decimal_comma(field("capital_social")),
               F.lit("capital_social")),
        F.when(~is_valid_int(field("natureza_juridica")), F.lit("natureza_juridica")),
        F.when(~is_valid_int(field("qualificacao_responsavel")),
               F.lit("qualificacao_responsavel")),
    )
    company_lines = sized.where(F.col("arquivo").startswith("EMPRESAS")
                                & (F.col("n_campos") == width))
    bad_values = (company_lines
                  .select("arquivo", "num_linha", F.explode(F.array_compact(checks)).alias("motivo"),
                          "n_campos"))
    return wrong_width.unionByName(bad_values)
