"""Typed parsing of registry text: decimal-comma capital, integer codes, yyyyMMdd dates.

Bad numbers must fail the stage rather than turn into NULL, so the parsers pair a
``try_cast`` with ``raise_error``; that behaves the same with or without ANSI mode.
Bad dates become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Eight digits, as in yyyyMMdd.
DATE_TEXT = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma_text(c: Column | str) -> Column:
    """The text with every decimal comma turned into a point."""
    return F.replace(_col(c), F.lit(","), F.lit("."))


def decimal_comma_value(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The decimal a decimal-comma text stands for, or NULL when it is not a number."""
    text = decimal_comma_text(c)
    value = text.try_cast(f"decimal({precision},{scale})")
    return F.when(text.rlike(DECIMAL_TEXT), value)


def is_valid_decimal_comma(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """True when the text is NULL or a decimal-comma number that fits the type once it is
    rounded to ``scale`` places."""
    c = _col(c)
    return c.isNull() | decimal_comma_value(c, precision, scale).isNotNull()


def parse_decimal_comma(c: Column | str, name: str = "capital_social",
                        precision: int = 18, scale: int = 2) -> Column:
    """Decimal-comma text to ``decimal(precision, scale)``; NULL stays NULL.

    A third decimal place rounds half up. Text that is not a number fails the query.
    """
    c = _col(c)
    value = decimal_comma_value(c, precision, scale)
    message = F.concat(F.lit(f"{name}: not a decimal number: '"), c, F.lit("'"))
    return (F.when(c.isNull(), F.lit(None).cast(f"decimal({precision},{scale})"))
            .when(value.isNotNull(), value)
            .otherwise(F.raise_error(message).cast(f"decimal({precision},{scale})")))


def int_value(c: Column | str) -> Column:
    """The 32-bit integer a text stands for, or NULL when it is not one."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def is_valid_int(c: Column | str) -> Column:
    """True when the text is NULL or an integer within 32 bits."""
    c = _col(c)
    return c.isNull() | int_value(c).isNotNull()


def parse_int_code(c: Column | str, name: str = "code") -> Column:
    """Integer text to ``int``, so '05' is 5; NULL stays NULL; other text fails the query."""
    c = _col(c)
    value = int_value(c)
    message = F.concat(F.lit(f"{name}: not an integer: '"), c, F.lit("'"))
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(value.isNotNull(), value)
            .otherwise(F.raise_error(message).cast("int")))


def parse_date_or_null(c: Column | str, pattern: str = "yyyyMMdd") -> Column:
    """A date when the text is exactly a real calendar date in ``pattern``, else NULL.

    The parsed date is formatted back and compared with the text, so partial matches
    and out-of-range fields ('00000000', '20230230') never slip through.
    """
    c = _col(c)
    parsed = F.try_to_date(c, pattern)
    shape = c.rlike(DATE_TEXT) if pattern == "yyyyMMdd" else F.lit(True)
    exact = F.date_format(parsed, pattern) == c
    return F.when(shape & exact, parsed)
