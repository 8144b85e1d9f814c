"""Matching partner companies to registered ones by name."""

import random

from registrolake.plans.people import _alike_pairs, most_alike


def _triples(name):
    return {name[i:i + 3] for i in range(len(name) - 2)}


def _likeness(a, b):
    return len(a & b) / len(a | b)


def test_most_alike_equals_comparing_all_names(spark):
    # Company names made up for the test.
    rng = random.Random(3)
    parts = ["BRI", "SOL", "VAR", "MEL", "TO", "LHO"]

    def name():
        return "".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice([" LOJA LTDA", " PADARIA ME", ""])

    known = {f"{i:08d}": name() for i in range(400)}
    asked = {name() for _ in range(150)} | {"AB", "BRISOLBRISOL", "SEM PAR ALGUM"}
    expected = {}
    for a in asked:
        scores = [(-_likeness(_triples(a), _triples(b)), i) for i, b in known.items()
                  if _triples(a) and _triples(b)]
        if scores and -min(scores)[0] >= 0.7:
            expected[a] = (min(scores)[1], -min(scores)[0])
    found = most_alike(spark.createDataFrame([(a,) for a in asked], "name string"),
                       spark.createDataFrame(list(known.items()), "id string, name string"))
    assert {r["name"]: (r["id"], r["likeness"]) for r in found.collect()} == expected
    assert len({round(likeness, 1) for _, likeness in expected.values()}) > 2


def test_unlike_names_with_a_common_substring_end_inside_the_join(spark):
    alike = spark.sql("SELECT array('ABC', 'BCD') all, 7L low, 0L high, 'a' name, 'k' id FROM range(2)")
    plan = _alike_pairs(alike.drop("id"), alike.drop("name"), 7)._jdf.queryExecution().analyzed().toString()
    assert any("Join Inner" in line and "bit_count" in line for line in plan.splitlines()), plan
