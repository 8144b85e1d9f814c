"""Relational steps of the layers: projection, required fields, defaults, dedup, joins,
per-company aggregates.

Skew is the main concern: one company (a cooperative) may hold a third of all partner
rows. Every aggregate here is combinable, so Spark reduces each map partition before
the shuffle; the dedup limits each key before the shuffle too; and the row-level join
spreads the rows of any key over a row threshold across salted tasks (adaptive
execution's skew-join splitting covers what remains).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrolake.functions.codes import DOMESTIC_COUNTRIES, is_foreign

COMPANY_REQUIRED = ("cnpj", "razao_social", "natureza_juridica")
PARTNER_REQUIRED = ("cnpj", "nome_socio", "documento_socio")


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns``, in that order."""
    return df.select(*columns)


def require_fields(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows whose ``required`` fields are all non-NULL; empty strings pass."""
    return df.dropna(how="any", subset=list(required))


def first_missing_field(required: Sequence[str]) -> Column:
    """Name of the first NULL field among ``required``, or NULL when none is missing."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def required_field_rejects(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows that :func:`require_fields` drops, with ``campo``, the first missing field."""
    campo = first_missing_field(required)
    return df.where(campo.isNotNull()).withColumn("campo", campo)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default, keeping the column's type."""
    out = df
    types = dict(df.dtypes)
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(types[name])))
    return out


def _ordering(order: Sequence[str], keep: str) -> list[Column]:
    if keep == "first":
        return [F.col(c).asc_nulls_first() for c in order]
    if keep == "last":
        return [F.col(c).desc_nulls_last() for c in order]
    raise ValueError("keep must be 'first' or 'last'")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     keep: str = "first", existing: DataFrame | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the first by ascending ``order``.

    ``keep='last'`` keeps the last instead. ``order`` must identify rows within a key
    for the survivor to be deterministic. Spark plans ``row_number() == 1`` as a
    group limit that also runs before the shuffle, so a hot key ships at most one
    row per map partition.

    Keys that occur in ``existing`` are left out. Their rows come first in the same pass, so
    ``df`` need not be shuffled again for an anti-join.
    """
    ordering = _ordering(order, keep)
    if existing is not None:
        df = df.withColumn("_is_new", F.lit(True)).unionByName(
            existing.select(*keys, F.lit(False).alias("_is_new")), allowMissingColumns=True)
        ordering = [F.col("_is_new"), *ordering]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    first = (df
             .withColumn("_rank_in_key", F.row_number().over(window))
             .where(F.col("_rank_in_key") == 1)
             .drop("_rank_in_key"))
    return first if existing is None else first.where("_is_new").drop("_is_new")


def _null_safe_condition(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        condition = term if condition is None else condition & term
    return condition


def anti_join_null_safe(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` (NULLs equal) do not occur in ``existing``."""
    right = existing.select(*keys).distinct()
    return df.join(right, _null_safe_condition(df, right, keys), "left_anti")


def attach_partners(companies: DataFrame, partners: DataFrame, key: str = "cnpj",
                    partner_columns: Sequence[str] = ("documento_socio", "nome_socio", "pais")
                    ) -> DataFrame:
    """Left outer join of companies to their partners on ``key``.

    Companies without partners keep one row with NULL partner columns; partners with
    no company are dropped. Written as an inner join plus the unmatched companies (an
    anti-join against the distinct partner keys), because adaptive execution can split a
    company with very many partners in an inner join, but not in an outer one.
    """
    p = partners.select(key, *partner_columns)
    matched = companies.join(p, key)
    unmatched = companies.join(partners.select(key).distinct(), key, "left_anti")
    for name, dtype in p.dtypes:
        if name != key:
            unmatched = unmatched.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(unmatched)


def group_by_company(companies: DataFrame, partners: DataFrame, key: str = "cnpj",
                     attributes: Sequence[str] = ("razao_social", "capital_social"),
                     name: str = "linhas") -> DataFrame:
    """The rows of :func:`attach_partners` counted per company and ``attributes``.

    Partners are counted before the join, so a company with very many partners is one row
    in it. A company without partners has one joined row. NULLs group together.
    """
    counts = partners.groupBy(key).agg(F.count(F.lit(1)).alias("_partners"))
    return (companies.join(counts, key, "left").groupBy(key, *attributes)
            .agg(F.sum(F.coalesce("_partners", F.lit(1))).alias(name)))


def partner_summary(partners: DataFrame, key: str = "cnpj", country: str = "pais",
                    domestic: tuple[str, ...] = DOMESTIC_COUNTRIES) -> DataFrame:
    """Per company: partner rows (``total_socios``) and whether any is foreign.

    ``algum_estrangeiro`` is the OR of the foreign test over the company's partners,
    skipping NULL countries; it is NULL when every country is NULL.
    """
    return (partners
            .groupBy(key)
            .agg(F.count(F.lit(1)).cast("int").alias("total_socios"),
                 F.bool_or(is_foreign(country, domestic)).alias("algum_estrangeiro")))


def count_partners(companies: DataFrame, partners: DataFrame, key: str = "cnpj") -> DataFrame:
    """Per company, its matched partner rows as an int; 0 when there are none."""
    summary = partner_summary(partners, key).select(key, "total_socios")
    return (companies.select(key)
            .join(summary, key, "left")
            .select(key, F.coalesce("total_socios", F.lit(0)).alias("total_socios")))


def any_foreign(companies: DataFrame, partners: DataFrame, key: str = "cnpj",
                domestic: tuple[str, ...] = DOMESTIC_COUNTRIES) -> DataFrame:
    """Per company, whether any partner is foreign; NULL with no partner or no country."""
    summary = partner_summary(partners, key, domestic=domestic).select(key, "algum_estrangeiro")
    return companies.select(key).join(summary, key, "left")


def rows_checksum(df: DataFrame) -> tuple:
    """The number of rows of ``df`` and two sums of independent 64-bit hashes of them.

    It is the same for the same rows in any order, repeats included. Other rows have another
    one but for a chance of about 1 in 2^128, so large tables are compared without a shuffle.
    """
    # NULLs leave a hash as it is, so it also takes in where they stand.
    values = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())
