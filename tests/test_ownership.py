"""Circles, influence and people on small made-up tables, against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrolake.operators.graph import strong_components
from registrolake.plans.ownership import circular_ownership, company_influence, ultimate_owners
from registrolake.plans.people import near_names
from registrolake.plans.trends import lower_medians


def distances(n, links):
    """Fewest links from every node to every other."""
    far = np.full((n, n), np.inf)
    np.fill_diagonal(far, 0)
    for a, b in links:
        far[a, b] = min(far[a, b], a != b)
    for k in range(n):
        far = np.minimum(far, far[:, k:k + 1] + far[k:k + 1])
    return far


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components(spark, seed):
    rng, n = random.Random(seed), 40
    links = [(rng.randrange(n), rng.randrange(n)) for _ in range(45 + 12 * seed)]
    far = distances(n, links)
    expected = {}
    for a in range(n):
        together = [b for b in range(n) if np.isfinite(far[a, b] + far[b, a])]
        if len(together) > 1:
            expected[a] = min(together)
    rows = strong_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert expected and len(rows) == len(expected) and dict(map(tuple, rows)) == expected


@pytest.fixture(scope="module")
def registry(spark):
    """Companies 0 to 29, owned by each other, by themselves and by one person each."""
    rng, n = random.Random(7), 30
    links = {(rng.randrange(20), rng.randrange(n)) for _ in range(33)} | {(3, 3), (5, 6), (6, 5)}
    partners = [(f"{a:08}", f"{b:08}000199", f"COMPANY {b}") for a, b in links] \
        + [(f"{a:08}", f"{a:06}", f"PERSON {a}") for a in range(n)] + [("99999999", "1", "ORPHAN")]
    return (n, sorted(links), spark.createDataFrame([(f"{i:08}",) for i in range(n)], "cnpj string"),
            spark.createDataFrame(partners, "cnpj string, documento_socio string, nome_socio string"))


def test_circles_in_the_registry(registry):
    n, links, companies, partners = registry
    far = distances(n, links)
    circles = {r["cnpj"]: (r["circulo"], r["empresas"]) for r in
               circular_ownership(companies, partners).collect()}
    for a in range(n):
        together = [b for b in range(n) if np.isfinite(far[a, b] + far[b, a])]
        assert circles.get(f"{a:08}") == ((f"{min(together):08}", len(together))
                                          if len(together) > 1 else None)


def test_influence_solves_its_rule(registry):
    n, links, companies, partners = registry
    passed = np.zeros((n, n))
    for a, b in links:
        passed[b, a] = a != b
    parts = passed.sum(axis=0)
    passed = np.where(parts > 0, passed / np.maximum(parts, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    rows = company_influence(companies, partners).collect()
    scores = {r["cnpj"]: r["influencia"] for r in rows}
    assert len(rows) == n and sum(scores.values()) == pytest.approx(1)
    for a in range(n):
        assert scores[f"{a:08}"] == pytest.approx(exact[a], rel=1e-3)
    alone = company_influence(companies, partners.limit(0)).collect()
    assert {round(r["influencia"], 12) for r in alone} == {round(1 / n, 12)}


def test_owners_through_circles(registry):
    n, links, companies, partners = registry
    far = distances(n, links)
    got = {(r["cnpj"], r["cnpj_final"]): r["passos"] for r in
           ultimate_owners(companies, partners).collect()}
    assert got == {(f"{a:08}", f"{b:08}"): far[a, b] for a in range(n) for b in range(n)
                   if np.isfinite(far[a, b])}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names(spark):
    rng = random.Random(3)
    names = {(rng.choice("pq"), "".join(rng.choices("AB ", k=rng.randint(1, 9)))) for _ in range(150)}
    rows = near_names(spark.createDataFrame(sorted(names), "digits string, name string"),
                      "digits", "name").collect()
    expected = {(k, frozenset((a, b))) for k, a in names for m, b in names
                if k == m and a != b and edits(a, b) <= 2}
    assert len(rows) == len(expected)
    assert {(r["block"], frozenset((r["a"], r["b"]))) for r in rows} == expected


def test_near_names_gathers_no_side_of_its_join(spark):
    names = spark.range(2).selectExpr("'p' AS digits", "concat('ANA', id) AS name")
    plan = near_names(names, "digits", "name")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_medians_of_large_and_small_groups(spark):
    rng = random.Random(4)
    values = {g: [rng.choice([1, 5, rng.randrange(10**6)]) for _ in range(k)]
              for g, k in ((None, 30_001), ("a", 1), ("b", 2), ("c", 777))}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    got = {r["g"]: (r["median"], r["n"]) for r in lower_medians(df, ["g"], "v").collect()}
    assert got == {g: (sorted(vs)[(len(vs) - 1) // 2], len(vs)) for g, vs in values.items()}
    assert lower_medians(df.where(F.lit(False)), ["g"], "v").count() == 0
