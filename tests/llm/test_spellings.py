"""Words one edit apart, found in blocks, against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from registrolake.llm.spellings import group_spellings, near_words, words_of


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_all_near_pairs_once(spark):
    rng = random.Random(5)
    # Few letters, so that many words are near and edits have several places; long words too.
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(900)}
    words |= {"x" * 70, "x" * 71, "x" * 30 + "y" + "x" * 40, "z" * 5000, "z" * 4999, "a\nb", "a\n"}
    vocabulary = spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, n long")
    got = [tuple(r) for r in near_words(vocabulary).collect()]
    expected = {(a, b, len(b)) for pair in combinations(words, 2) if one_edit(*pair)
                for a, b in (pair, pair[::-1])}
    assert len(got) == len(expected) and set(got) == expected


def test_forms_and_roots(spark):
    # Made-up words: a chain of ever more frequent ones, a tie, a rare and a short word.
    counts = {"colouurr": 5, "colourr": 25, "colours": 125, "colourt": 125, "mainly": 5,
              "mainlx": 4, "short": 90, "shortt": 7, "alone-here": 6}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    words = spark.createDataFrame(rows, "word string").withColumn("n", F.lit("extra"))
    got = {r["word"]: tuple(r)[1:] for r in group_spellings(words).collect()}
    assert got == {
        "colouurr": ("colourr", "colours", 5, 1, 25),
        "colourr": ("colours", "colours", 25, 3, 125),
        "colours": (None, "colours", 125, 2, None),
        "colourt": (None, "colourt", 125, 2, None),
        "mainly": (None, "mainly", 5, 0, None),
        "shortt": (None, "shortt", 7, 0, None),
        "alone-here": (None, "alone-here", 6, 0, None),
    }
    assert group_spellings(words.limit(0)).count() == 0


def test_words_of_text(spark):
    texts = ["", None, "ÀÉclair éÉtudes x1234567 abc-defghi Straßen÷x", "a" * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(words_of(F.col("text"))).collect()]
    assert got == [[], None, ["ÀÉclair", "éÉtudes", "defghi", "straßen÷x"], ["a" * 100_000]]
