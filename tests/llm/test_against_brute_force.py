"""Corpus operators against plain versions of what they compute."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from registrolake.llm import simhash as simhash_module
from registrolake.llm.boilerplate import drop_boilerplate, host_of
from registrolake.llm.chat import escape, format_conversations, parse_turn, unescape
from registrolake.llm.decontamination import contamination
from registrolake.llm.fingerprints import likeness, order_minhash
from registrolake.llm.html_text import render_page
from registrolake.llm.licences import SENTENCES, scan_licences
from registrolake.llm.mixing import (
    count_words, mix_documents, mix_sources, plan_mix, source_targets,
)
from registrolake.llm.quality import score_documents
from registrolake.llm.sharding import assign_shards
from registrolake.llm.simhash import near_links, with_fingerprint
from registrolake.operators.graph import connected_components
from registrolake.sources.tables import read_table


def plain_components(nodes, links):
    lowest = {n: n for n in nodes}

    def find(n):
        while lowest[n] != n:
            n = lowest[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        lowest[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("long_entry", [2, 32])
def test_fingerprint_links_lose_no_connection(spark, monkeypatch, long_entry):
    """A dense ball of fingerprints, random ones, and the extreme values."""
    monkeypatch.setattr(simhash_module, "LONG_ENTRY", long_entry)
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    marks = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
             for _ in range(150)} | {rng.getrandbits(64) for _ in range(100)} | {0, 1, 3, 7, 2 ** 64 - 1}
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in marks]
    table = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    links = [(r["a"], r["b"]) for r in near_links(table).collect()]
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= 2 for a, b in links)
    wanted = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2]
    assert plain_components(signed, links) == plain_components(signed, wanted)


def test_fingerprint_bits(spark, small_dir):
    """Each bit by its own count over the shingle hashes, repeats included."""
    def plain(text):
        words = re.findall("[^ \\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64)
                   if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \t"), (-4, "One"), (-5, "a b c a b c a"),
                                 (-6, "É\u00a0x\x1fy z")], "doc_id long, text string")
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").union(odd)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in with_fingerprint(docs).collect():
        assert row["fingerprint"] % (1 << 64) == plain(texts[row["doc_id"]]), row["doc_id"]


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (301, 300)] \
        + [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert found == plain_components(nodes, edges)


def test_contamination_counts_every_covered_word(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    items = read_table(spark, small_dir, "benchmark")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item in items.collect():
        own = words(item["text"])
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i:i + size])].add(str(item["item_id"]))
    expected = {}
    for doc in docs.collect():
        own, covered, found = words(doc["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    covered.update(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        expected[doc["doc_id"]] = (len(own), len(covered), sorted(found))
    got = {r["doc"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
           for r in contamination(docs, items).collect()}
    assert got == expected and any(v[1] for v in got.values())


def test_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 1000, 2.0), ("c", 100, 1.0), (None, 500, 5.0)],
                                    "source string, source_size long, weight double")
    target = {r["source"]: r["target"] for r in source_targets(sources).collect()}
    # a stops at 30; 1580 are left for weights 2, 1 and 5, of which c and the null source fit.
    assert target["a"] == 30.0
    assert target["b"] == pytest.approx(395.0) and target["c"] == pytest.approx(197.5)
    assert target[None] == pytest.approx(987.5)


def test_mix_cuts_the_last_document_of_a_budget(spark):
    """Made-up sources: one long document, short ones, and one source that is repeated."""
    rows = [(1, "a " * 1000, "long")] + [(10 + i, f"w{i} x  y\n", "short") for i in range(200)] \
        + [(500 + i, " p q ", "small") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs.withColumn("size", count_words(F.col("text"))), "size",
                    lambda s: s.withColumn("weight", F.lit(1.0))).collect()
    texts, taken, targets = {r[0]: r[1] for r in rows}, Counter(), {}
    for r in plan:
        taken[r["source"]] += r["size"] * r["copies"] + r["part"]
        targets[r["source"]] = r["target"]
    assert targets["small"] == 18 and all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    mixed = mix_sources(docs).collect()
    assert all(texts[r["doc_id"]].startswith(r["text"]) for r in mixed)
    assert sum(r["text"] != texts[r["doc_id"]] for r in mixed) <= 3
    assert sum(len(r["text"].split()) for r in mixed) == pytest.approx(1606, abs=3)


def test_mix_comes_near_its_targets_and_repeats(spark, small_dir):
    rows = mix_documents(spark, small_dir).collect()
    assert rows and sorted(rows) == sorted(mix_documents(spark, small_dir).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    sources = {r["doc_id"]: r["source"] for r in read_table(spark, small_dir, "documents").collect()}
    taken, targets = Counter(), {}
    for r in rows:
        taken[sources[r["doc_id"]]] += r["taken"]
        targets[sources[r["doc_id"]]] = r["target"]
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())


def test_every_shard_has_the_mixture(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 4 < 3, "big").otherwise("small").alias("source"))
    shares = assign_shards(rows, 8).groupBy("shard").agg(
        F.count("*").alias("n"), F.count_if(F.col("source") == "small").alias("small")).collect()
    assert {r["n"] for r in shares} == {500}
    assert all(abs(r["small"] - 125) <= 2 for r in shares)


def test_quality_on_held_out_labels(spark, medium_dir):
    scores = score_documents(spark, medium_dir).where("held_out")
    labels = read_table(spark, medium_dir, "labels").select("doc_id", "quality")
    rows = scores.join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95


def test_order_minhash_follows_edits(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    texts = [" ".join(words), " ".join(words[:-30] + ["x"] * 30), " ".join(words[300:] + words[:300]),
             " ".join(rng.sample(words, 600)), "other " * 600]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select(
        order_minhash(F.col("text")).alias("mark"))
    first = order_minhash(F.lit(texts[0]))
    same, edited, moved, shuffled, other = (
        r[0] for r in table.select(likeness(first, F.col("mark"))).collect())
    assert same == 1.0
    assert same > edited > moved > shuffled >= other    # same words in another order are unlike


def test_boilerplate_ratio_of_each_host(spark):
    pages = [(i, f"https://u@{'A' if i < 10 else 'b'}.example.com:80/x",
              ["menu", f"text {i}"] + (["half", "half"] if i % 2 else [])) for i in range(13)]
    table = spark.createDataFrame(pages, "id int, url string, lines array<string>").withColumn(
        "host", host_of(F.col("url")))
    kept = {r["id"]: r["kept"] for r in drop_boilerplate(table, 0.5, 3).collect()}
    # Half of the pages of the first host have "half": not more than the ratio.
    assert kept == {i: [x for x in lines if x != "menu"] for i, _, lines in pages}


def test_licence_rules(spark):
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = {"\n".join(bsd): ["BSD-3-Clause"], "\n * ".join(bsd[:3]): ["BSD-2-Clause"],
             bsd[1] + " " + bsd[0]: [], "no stop\nReleased under the MIT License.": ["MIT"],
             SENTENCES["gpl-2-later"].replace(" ", "\n"): ["GPL-2.0-or-later"],
             "Not released under the MIT License.": []}
    rows = scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["licences"] for r in rows} == texts


def test_page_layout():
    page = ("<title>t</title><script>var a='</p>'</script><h1>Head</h1>intro <b>bold<p>one<br>two  &amp;"
            "<p hidden>no</p><ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Qty"
            "<tr><td>Apple pie<td>3</table><span style='display:none'><span>no</span>no</span>end")
    assert render_page(page) == ("Head\n\nintro bold\n\none\ntwo &\n\n- a\n- b\n  1. x\n  2. y\n\n"
                                 "Name       Qty\nApple pie  3\n\nend")


PIECES = st.sampled_from(["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "|end|>", "a", "\n"])


@settings(max_examples=500, deadline=None)
@given(st.lists(PIECES, max_size=9).map("".join))
def test_escaping_is_reversible(text):
    hidden = escape(text)
    assert unescape(hidden) == text
    assert not any(mark in hidden for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<|end|>"))


def test_events_fold_into_final_messages(spark):
    """A made-up log with a streamed answer, an edit and a regeneration."""
    log = [(1, 0, 1, "message", "user", "helo"), (1, 1, 2, "message", "assistant", "Hi"),
           (1, 1, 3, "delta", None, " there"), (1, 2, 4, "message", "user", "dropped"),
           (1, 0, 5, "edit", None, "hello"), (1, 1, 6, "regenerate", None, None),
           (1, 1, 7, "delta", None, "Good "), (1, 1, 8, "delta", None, "day</s>"),
           (1, 2, 9, "message", "user", "bye")]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    rows = sorted(format_conversations(events).collect(), key=lambda r: r["turn"])
    assert [parse_turn(r["formatted"]) for r in rows] == [
        ("user", "hello"), ("assistant", "Good day</s>"), ("user", "bye")]
    learned = [unescape(r["formatted"][r["loss_start"]:r["loss_end"]]) for r in rows]
    assert learned == ["", "Good day</s>", ""]


def test_late_events_of_a_dropped_message(spark):
    """A made-up log: a delta and an edit arrive after their message was dropped."""
    log = [(1, 0, 1, "message", "assistant", "Hi"), (1, 1, 2, "message", "user", "gone"),
           (1, 2, 3, "message", "user", "old"), (1, 0, 4, "regenerate", None, None),
           (1, 1, 5, "delta", None, " late"), (1, 2, 6, "edit", None, "late"),
           (1, 0, 7, "delta", None, "Hello"), (1, 2, 8, "message", "user", "new"),
           (1, 2, 9, "delta", None, "er")]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    rows = sorted(format_conversations(events).collect(), key=lambda r: r["turn"])
    assert [parse_turn(r["formatted"]) for r in rows] == [("assistant", "Hello"), ("user", "newer")]


def test_pipeline_stages(spark, small_dir):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == docs.columns + ["shard", "slot"]
    assert 0 < result.count() <= docs.count() * 1.2
