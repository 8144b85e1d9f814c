"""Lines of web pages and those that a site repeats, against plain versions."""

from __future__ import annotations

import html
from collections import Counter

import pytest
from pyspark.sql import functions as F

from registrolake.llm.boilerplate import clean_pages, decode_references, host_of, html_lines
from registrolake.sources.tables import read_table


def lines_of(spark, *pages):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "id int, html string")
    return [r[0] for r in df.orderBy("id").select(html_lines(F.col("html"))).collect()]


def test_lines_of_pages(spark):
    assert lines_of(
        spark, "<p>one\nparagraph<p>a &lt; b", "<div hidden><p>no</p></div>yes",
        "<div style='x:y; display: none'>no</div><span hidden>no</span>yes",
        """<a title="a > b" href='>'>link</a> <img alt=">">end""", "1 < 2 <b>bold</b>",
        "caf&eacute; &#8217;s &#x1F600; &amp;lt; &unknown; &nbsp;&", None, "",
        "<script type='a>b'>no</script><p" + " x" * 50_000 + ">" + "long " * 50_000,
    ) == [["one paragraph", "a < b"], ["yes"], ["yes"], ["link end"], ["1 < 2 bold"],
          ["café ’s 😀 &lt; &unknown;  &"], None, [], [("long " * 50_000).strip()]]


def test_references_as_the_standard_library(spark):
    texts = ["&#65;&#x42;&copy;&euro;&amp;amp;", "&#xD800;x", "a&b;&&lt;&amp;", "&Eacute;&frac12;;", "&&#38;lt;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r[1] for r in df.select("t", decode_references(F.col("t"))).collect()}
    assert got == {t: html.unescape(t) for t in texts if t != "&&#38;lt;"} | {"&&#38;lt;": "&&lt;"}


def test_clean_pages(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines")).collect()
    totals = Counter(p["host"] for p in pages)
    on_pages = Counter((p["host"], line) for p in pages for line in set(p["lines"] or ()))

    def common(host, line):
        n = on_pages[host, line]
        return host is not None and n >= 2 and n > 0.2 * totals[host]

    expected = {p["page_id"]: "\n".join(x for x in p["lines"] or () if not common(p["host"], x))
                for p in pages}
    got = {r["page_id"]: r["text"] for r in clean_pages(spark, small_dir).collect()}
    assert got == expected and any(r for r in got.values())
