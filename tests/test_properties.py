"""Properties of the cleaning functions on random Latin-1 text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from registrolake.functions import (
    LATIN1_WHITESPACE, NULL_TOKENS, null_tokens, printable_ascii, strip_mask, strip_whitespace,
)

latin1 = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=255), max_size=20)
values = st.lists(st.one_of(latin1, st.sampled_from(NULL_TOKENS), st.none()), min_size=1,
                  max_size=30)


def run(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)])
            .collect()]


@settings(max_examples=20, deadline=None)
@given(values)
def test_cleaning_matches_python_and_is_idempotent(spark, vals):
    rows = run(spark, vals, null_tokens("v"), strip_whitespace("v"),
               strip_whitespace(strip_whitespace("v")), printable_ascii("v"),
               printable_ascii(printable_ascii("v")), strip_mask("v"), strip_mask(strip_mask("v")))
    for v, (nt, sw, sw2, pa, pa2, sm, sm2) in zip(vals, rows):
        if v is None:
            assert (nt, sw, pa, sm) == (None, None, None, None)
            continue
        assert nt == (None if v in NULL_TOKENS else v)
        assert sw == v.strip(LATIN1_WHITESPACE) == sw2
        assert pa == re.sub(r"[^\x20-\x7E]", "", v).strip(" ") == pa2
        assert sm == re.sub(r"[^\x20-\x7E]", "", v).replace("*", "").strip(" ") == sm2
        assert "*" not in sm and not sw.startswith(tuple(LATIN1_WHITESPACE))
