"""Column expressions used by the layer jobs."""

from registrolake.functions.codes import (
    DOMESTIC_COUNTRIES, SIZE_LABELS, TARGET_SIZE, UNKNOWN_SIZE, decode_size, is_foreign,
    is_target,
)
from registrolake.functions.parse import (
    decimal_comma_value, int_value, is_valid_decimal_comma, is_valid_int,
    parse_date_or_null, parse_decimal_comma, parse_int_code,
)
from registrolake.functions.text import (
    LATIN1_WHITESPACE, NULL_TOKENS, null_tokens, printable_ascii, strip_mask,
    strip_whitespace,
)
from registrolake.functions.time import (
    month_bounds_of, month_end, month_label, month_label_of, month_start, run_ts_text,
    run_ts_value, stamp_run,
)

__all__ = [
    "DOMESTIC_COUNTRIES", "LATIN1_WHITESPACE", "NULL_TOKENS", "SIZE_LABELS", "TARGET_SIZE",
    "UNKNOWN_SIZE", "decimal_comma_value", "decode_size", "int_value", "is_foreign",
    "is_target", "is_valid_decimal_comma", "is_valid_int", "month_bounds_of", "month_end",
    "month_label", "month_label_of", "month_start", "null_tokens", "parse_date_or_null",
    "parse_decimal_comma", "parse_int_code", "printable_ascii", "run_ts_text", "run_ts_value",
    "stamp_run", "strip_mask", "strip_whitespace",
]
