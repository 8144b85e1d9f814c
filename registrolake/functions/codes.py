"""Registry codes and business rules: size labels, foreign country, target company."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company size code -> label, as the registry publishes them.
SIZE_LABELS = {
    "01": "Microempresa",
    "02": "Pequeno Porte",
    "03": "Médio Porte",
    "04": "Grande Porte",
}
# Label for any other size code, NULL included.
UNKNOWN_SIZE = "Desconhecido"

# Country values that mark a domestic partner; anything else non-NULL is foreign.
DOMESTIC_COUNTRIES = ("BRASIL", "BRA")

# Size code of the companies the target rule looks for.
TARGET_SIZE = "03"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_size(c: Column | str, labels: dict[str, str] | None = None,
                default: str = UNKNOWN_SIZE) -> Column:
    """Label of a size code, matched exactly; ``default`` for anything else or NULL."""
    labels = SIZE_LABELS if labels is None else labels
    mapping = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, _col(c)), F.lit(default))


def is_foreign(c: Column | str, domestic: tuple[str, ...] = DOMESTIC_COUNTRIES) -> Column:
    """True unless the country is exactly one of ``domestic``; NULL for a NULL country."""
    return ~_col(c).isin(*domestic)


def is_target(size_code: Column | str, partner_count: Column | str,
              size: str = TARGET_SIZE, min_partners: int = 2) -> Column:
    """Target company: size code ``size`` and at least ``min_partners``; never NULL."""
    rule = (_col(size_code) == F.lit(size)) & (_col(partner_count) >= F.lit(min_partners))
    return F.coalesce(rule, F.lit(False))
