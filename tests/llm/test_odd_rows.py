"""Every corpus operator on rows with nulls, empty and very long texts, ties, repeated rows
and clashing column names, and on empty tables. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from registrolake.llm.boilerplate import drop_boilerplate
from registrolake.llm.chat import events_of_messages, format_conversations
from registrolake.llm.decontamination import contamination, drop_contaminated
from registrolake.llm.fingerprints import fingerprint_text, order_minhash
from registrolake.llm.html_text import visible_text
from registrolake.llm.licences import scan_licences
from registrolake.llm.mixing import mix_sources
from registrolake.llm.quality import reject_low_quality
from registrolake.llm.sharding import assign_shards
from registrolake.llm.simhash import drop_near_duplicates, near_duplicate_groups

LONG = "some quite long text " * 60_000
ROWS = [(1, "one two three four", "a", 7), (2, None, "a", 7), (3, "", None, None),
        (4, "one two three four", "b", 7), (4, "one two three four", "b", 7), (5, LONG, "b", 1),
        (None, "no id at all", None, 2), (6, "a b", "a", 7)]
# Extra columns named like columns that the operators use inside.
CLASHES = ("row", "doc", "hit", "size", "copies", "shard", "slot", "_key", "_row", "_at",
           "statistics", "found", "common", "fingerprint", "component_id", "weight", "target")


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string, n_chars long")
    return rows.where(F.lit(request.param == "odd")).withColumns(
        {c: F.lit("kept") for c in CLASHES})


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "Four five, six"), (2, None), (3, "a B"), (None, "a b")],
                                 "item_id long, text string")


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=str)


def test_near_duplicates_keep_one_of_each_group(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = [1, 2, 5, 6, None] if docs.count() else []
    assert ids(kept) == expected    # 3 is empty like 2; 4 copies 1; the row without id stays


def test_near_duplicates_without_or_with_shared_ids(spark):
    rows = [(7, "one text of its own"), (7, "and quite another one"), (8, "and quite another one"),
            (None, "a copy without id"), (None, "a copy without id"), (None, "one text of its own")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[1], rows[3]}, key=str)


def test_groups_have_one_row_per_document(docs):
    assert near_duplicate_groups(docs).count() == docs.count()


def test_contaminated_documents_go(docs, benchmark):
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert ids(kept) == ([1, 2, 3, 4, 4, 5, None] if docs.count() else [])
    assert contamination(docs, benchmark).count() == docs.count()
    assert drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_mixing_keeps_columns(docs):
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert (mixed.count() > 0) == (docs.count() > 0)


def test_shards_are_gapless(docs):
    rows = assign_shards(docs, 3).select("doc_id", "shard", "slot", "size").collect()
    assert len(rows) == docs.count()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(r["size"] == "kept" for r in rows)


def test_quality_keeps_all_without_labels(docs, spark):
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    kept = reject_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_quality_keeps_all_with_labels_of_one_class(docs, spark):
    labels = spark.createDataFrame([(i, 0) for i in range(1, 7)], "doc_id long, quality int")
    assert reject_low_quality(docs, labels).count() == docs.count()


def test_row_wise_operators(docs):
    marks = docs.select("text", fingerprint_text(order_minhash(F.col("text"))).alias("mark")).collect()
    by_text = {}
    for row in marks:
        assert len(row["mark"]) == 512
        assert by_text.setdefault(row["text"] or "", row["mark"]) == row["mark"]
    assert scan_licences(docs).where(F.size("licences") > 0).count() == 0
    assert docs.select(visible_text(F.col("text")).alias("t")).where("t is null").count() == 0


def test_boilerplate_keeps_pages_without_lines_or_host(docs):
    pages = docs.select("*", F.lower("source").alias("host"), F.split("text", " ").alias("lines"))
    assert drop_boilerplate(pages).count() == docs.count()


def test_boilerplate_of_a_host_with_two_pages(spark):
    pages = spark.createDataFrame([("a", ["menu", "x"]), ("a", ["menu", "y"]), ("b", ["menu", "z"])],
                                  "host string, lines array<string>")
    kept = sorted(r["kept"] for r in drop_boilerplate(pages).collect())
    assert kept == [["menu", "z"], ["x"], ["y"]]


def test_chat_of_null_roles_and_texts(docs):
    messages = docs.select(F.col("doc_id").alias("conv_id"), F.col("n_chars").alias("message"),
                           F.lit(None).cast("string").alias("role"), "text")
    formatted = format_conversations(events_of_messages(messages))
    assert formatted.where("formatted is null").count() == 0
