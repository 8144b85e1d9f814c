"""Text cleaning expressions: null tokens, whitespace strip, printable ASCII, unmasking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the default CSV reader the registry files were written for
# (pandas' default NA values): a field equal to one of them, exactly, is missing.
NULL_TOKENS = (
    "", "NA", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "N/A", "n/a",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters Python's str.strip() removes within the Latin-1 range:
# U+0009-U+000D, U+001C-U+0020, U+0085 and U+00A0.
LATIN1_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
)

# Anything outside printable ASCII (U+0020-U+007E), for a Java regex.
NON_PRINTABLE_ASCII = r"[^\x20-\x7E]"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``, with non-printable characters escaped."""
    out = []
    for ch in text:
        if ch in "'\\" or not (0x20 <= ord(ch) < 0x7F):
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _expr(c: Column | str) -> tuple[Column | None, str | None]:
    # Named columns become SQL text, so a whole expression is one call into the JVM.
    return (None, _ident(c)) if isinstance(c, str) else (c, None)


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the whole value equals one of ``tokens`` (case-sensitive), else the value."""
    column, name = _expr(c)
    if name is not None:
        listed = ", ".join(sql_literal(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(~column.isin(*tokens), column)


def strip_whitespace(c: Column | str, chars: str = LATIN1_WHITESPACE) -> Column:
    """Remove leading and trailing ``chars``; inner text, case and accents stay."""
    column, name = _expr(c)
    if name is not None:
        return F.expr(f"btrim({name}, {sql_literal(chars)})")
    return F.btrim(column, F.lit(chars))


def printable_ascii(c: Column | str) -> Column:
    """Delete every character outside U+0020-U+007E, then trim spaces at both ends."""
    column, name = _expr(c)
    if name is not None:
        return F.expr(f"trim(regexp_replace({name}, r'{NON_PRINTABLE_ASCII}', ''))")
    return F.trim(F.regexp_replace(column, NON_PRINTABLE_ASCII, ""))


def strip_mask(c: Column | str, mask: str = "*") -> Column:
    """Printable-ASCII cleaning, then delete every ``mask`` character, then trim spaces."""
    column, name = _expr(c)
    if name is not None:
        return F.expr(f"trim(replace(regexp_replace({name}, r'{NON_PRINTABLE_ASCII}', ''), "
                      f"{sql_literal(mask)}, ''))")
    cleaned = F.regexp_replace(column, NON_PRINTABLE_ASCII, "")
    return F.trim(F.replace(cleaned, F.lit(mask), F.lit("")))
