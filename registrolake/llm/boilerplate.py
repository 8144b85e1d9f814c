"""Line dedup by site: lines that stand on a large share of a host's pages go.

Menus, notices and footers repeat across the pages of one site but are rare elsewhere, so
frequency is measured per host: pages that contain a line divided by pages of the host.
Only DataFrame functions are used. Lines are counted by a 64-bit hash after map-side
partial counts, so a host or line that is everywhere costs one row per task.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.session import scratch_folder
from registrolake.sources.tables import read_table

# A line on more than this share of a host's pages is boilerplate ...
BOILERPLATE_RATIO = 0.2
# ... if it is on at least so many of them; a host's only page has every line on all pages.
MIN_PAGES = 2


def host_of(url: Column) -> Column:
    """Lower-case host name of an address; null without one."""
    host = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.lower(host))


# Inside of a tag: attribute values may hold a ">".
_INSIDE = r"""[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+"""
_UNSEEN = (r"(?is)<!--.*?-->|<(script|style|title|template|noscript)\b" + _INSIDE + r">.*?</\1\s*>"
           r"""|<([a-z][a-z0-9]*)\b(?=[^>]*?\s(?:hidden[\s>=/]|style\s*=\s*["'][^"'>]*"""
           r"(?:display\s*:\s*none|visibility\s*:\s*hidden)))" + _INSIDE + r">.*?</\2\s*>")
_BREAK = (r"(?i)</?(?:p|div|li|ul|ol|dl|dt|dd|h[1-6]|br|hr|tr|table|article|section|nav|header|"
          r"footer|main|aside|body|blockquote|pre)\b" + _INSIDE + ">")
# A reference to a character by name or number, other than to "&" itself.
_REFERENCE = r"&(?!amp;)(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z]+[0-9]*);"

# Those that are looked for first, as most pages have no others.
_FREQUENT = ("nbsp", "lt", "gt", "quot", "copy", "middot")


def decode_references(text: Column) -> Column:
    """Text with character references (HTML 4 names and all numbers) as characters."""
    names = F.create_map(*[F.lit(v) for name, code in name2codepoint.items() for v in (name, chr(code))])

    def decoded(part: Column) -> Column:
        name = F.substring_index(part, ";", 1)
        code = F.when(F.lower(F.substring(name, 1, 2)) == "#x", F.conv(F.substring(name, 3, 8), 16, 10)) \
            .otherwise(F.substring(name, 2, 8)).cast("long")
        # Numbers that name no character stand for U+FFFD.
        known = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(known, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")
        found = F.when(name.startswith("#"), char).otherwise(F.try_element_at(names, name))
        return F.coalesce(F.concat(found, F.substr(part, F.length(name) + 2)), F.concat(F.lit("&"), part))

    def others(rest: Column) -> Column:
        # A zero byte marks the references, as pages cannot hold one.
        marked = F.regexp_replace(F.replace(rest, F.lit("\0"), F.lit("")), f"({_REFERENCE})", "\0$1")
        return F.array_join(F.transform(F.split(marked, "\0&"), lambda part, i: F.when(
            i == 0, part).otherwise(decoded(part))), "")

    for name in _FREQUENT:
        text = F.replace(text, F.lit(f"&{name};"), F.lit(chr(name2codepoint[name])))
    # Inside the function the text is a value, which is not computed again for each use.
    return F.transform(F.array(text), lambda rest: F.replace(F.when(
        rest.rlike(_REFERENCE), others(rest)).otherwise(rest), F.lit("&amp;"), F.lit("&")))[0]


def html_lines(html: Column) -> Column:
    """Text lines of a page: one per block element, without markup, hidden parts or empty
    lines; line breaks of the source are spaces. Null gives none.

    A hidden element ends at the first end tag of its name, so where elements of that name
    stand inside it, the rest of it stays.
    """
    shown = F.regexp_replace(html, _UNSEEN, "")
    broken = F.regexp_replace(F.regexp_replace(shown, r"\s+", " "), _BREAK, "\n")
    text = F.regexp_replace(broken, "</?[a-zA-Z!?]" + _INSIDE + ">", "")
    lines = F.split(F.translate(decode_references(text), "\u00a0", " "), r"\s*\n\s*")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Rows (``host``, ``common``): hashes of each host's boilerplate lines.

    ``pages`` has ``host`` and ``lines``. The shares of a host's lines add up to its mean
    number of lines per page, so ``common`` has at most that number divided by ``ratio``.
    """
    lines = F.coalesce("lines", F.array().cast("array<string>"))
    hashes = F.transform(F.array_distinct(lines), lambda line: F.xxhash64(line))
    # A null stands for the page itself, so one pass counts pages and lines.
    counts = (pages.where("host is not null")
              .select("host", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), hashes))
                      .alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.where("line is null").select(F.col("host").alias("site"), F.col("n").alias("total"))
    return (counts.where(F.col("line").isNotNull() & (F.col("n") >= min_pages))
            .join(totals, F.col("host") == F.col("site"))
            .where(F.col("n") > ratio * F.col("total"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def drop_boilerplate(pages: DataFrame, ratio: float = BOILERPLATE_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Replace ``lines`` by ``kept``, the lines that are not boilerplate of the ``host``,
    in order, and add ``n_dropped``.

    A line that stands on fewer than ``min_pages`` pages stays, whatever its share. Repeated
    lines of one page count once but go together. Pages without a host lose
    nothing; null lines are treated as none. The small table of boilerplate is stored in
    the shared folder first, so that Spark knows its size when it plans the join.
    """
    path = scratch_folder(pages.sparkSession, "boilerplate")
    boilerplate_lines(pages, ratio, min_pages).write.parquet(path)
    common = pages.sparkSession.read.parquet(path).withColumnRenamed("host", "common_host")
    lines = F.coalesce("lines", F.array().cast("array<string>"))
    known = F.coalesce("common", F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda line: ~F.array_contains(known, F.xxhash64(line)))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns
                                   if c not in ("lines", "kept", "n_dropped")]).alias("row"), "lines", F.col("host").alias("site"))
    return (rows.join(common, F.col("site") == F.col("common_host"), "left")
            .select("row", lines.alias("lines"), kept.alias("kept"))
            .select("row.*", "kept", (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every page without the boilerplate lines of its site.

    Lines are needed for the counts and for the result, and finding them costs more than
    all else, so they are stored in the shared folder once.
    """
    path = scratch_folder(spark, "page-lines")
    read_table(spark, data_dir, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines")
    ).write.parquet(path)
    return drop_boilerplate(spark.read.parquet(path)).select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"),
        F.size("kept").cast("long").alias("n_kept"), "n_dropped")
