"""Finding who partners are: the same people behind masked documents and varying names, and
the registered companies behind partner companies without a tax id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrolake.functions.text import printable_ascii
from registrolake.operators.graph import connected_components
from registrolake.session import checkpoint_root, stored_copy

# Likeness of a partner company's name to that of a registered one, in tenths: each is sought
# for the names without a match at the one before, and the last is the least that counts.
TENTHS = (10, 8, 7)
# Tasks over which names that share a substring are spread.
SPREAD = 16
# Single-character edits that may turn one spelling of a name into another.
MAX_EDITS = 2


def name_text(name: Column) -> Column:
    """A name in upper case, with runs of spaces as one."""
    return F.upper(F.regexp_replace(name, " +", " "))


def _piece(number: int, length: Column) -> tuple[Column, Column]:
    """Place (from 0) and length of one of the ``MAX_EDITS`` + 1 pieces of a text."""
    cuts = [F.floor(length * i / (MAX_EDITS + 1)).cast("int") for i in (number, number + 1)]
    return cuts[0], cuts[1] - cuts[0]


def near_names(names: DataFrame, block: str, name: str) -> DataFrame:
    """Pairs (``block``, ``a``, ``b``) of different names of one block that are at most
    ``MAX_EDITS`` edits apart, each pair once.

    So few edits leave one of three pieces of the shorter name whole, and at most two places
    off in the longer one. Only names that share such a piece are compared, so a block of
    many unlike names gives few pairs. Spark does not foresee how many pieces a name gives, so
    the join is told to shuffle them rather than to gather one side.
    """
    length = F.length(name)

    def piece(length: Column, number: int, start: Column, size: Column) -> Column:
        return F.xxhash64(length, F.lit(number), F.substring(name, start + 1, size))

    own, sought = [], []
    for number in range(MAX_EDITS + 1):
        own.append(piece(length, number, *_piece(number, length)))
        for shorter in range(MAX_EDITS + 1):
            start, size = _piece(number, length - shorter)
            # A piece with more edits before or after it than these places allow leaves another
            # piece whole that has fewer.
            after = MAX_EDITS - number
            for shift in range(max(-number, shorter - after), min(number, shorter + after) + 1):
                fits = (length >= shorter) & (start + shift >= 0) & (start + shift + size <= length)
                sought.append(F.when(fits, piece(length - shorter, number, start + shift, size)))
    filed = names.select(F.col(block).alias("block"), F.col(name).alias("a"),
                         F.explode(F.array(*own)).alias("piece"))
    asked = names.select(F.col(block).alias("block"), F.col(name).alias("b"), F.explode(
        F.array_distinct(F.array_compact(F.array(*sought)))).alias("piece"))
    # Of two names of one length, only the order a < b counts.
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (filed.join(asked.hint("merge"), ["block", "piece"]).where((F.col("a") != F.col("b")) & once)
            .select("block", "a", "b").distinct()
            .where(F.levenshtein("a", "b", MAX_EDITS) >= 0))


def same_person(silver_partners: DataFrame) -> DataFrame:
    """The person behind every partner row of a natural person, and in how many companies.

    Rows match if the six digits that a mask leaves of a document are equal and the names are
    at most ``MAX_EDITS`` edits apart, but never if both show different full documents. A
    person is all rows that matches connect; ``pessoa`` is its smallest company and document.
    """
    checkpoint_root(silver_partners.sparkSession)
    document = F.col("documento_socio")
    full = document.rlike("^[0-9]{11}$")
    rows = (silver_partners.where((F.col("tipo_socio") == "2") & (full | document.rlike("^[0-9]{6}$")))
            .select("cnpj", "documento_socio", name_text(F.col("nome_socio")).alias("name"),
                    F.when(full, F.substring(document, 4, 6)).otherwise(document).alias("digits"),
                    F.when(full, document).otherwise("").alias("full")))
    row_id = F.concat_ws("/", "cnpj", "documento_socio")
    # Rows alike in digits, document and name are one node; those without a name stand alone.
    node = F.when(F.col("name") == "", row_id).otherwise(F.concat_ws("|", "digits", "full", "name"))
    # The sides of the joins below grow with the partners, but look small to Spark, as it judges
    # them by the compressed files they come from. So none may be gathered on the driver.
    rows = rows.withColumn("node", node).checkpoint()
    nodes = rows.where("name <> ''").select("node", "digits", "full", "name").distinct().checkpoint()
    names = nodes.select("digits", "name").distinct()
    several = names.groupBy("digits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = near_names(names.join(several.hint("merge"), "digits", "left_semi"), "digits", "name")
    alike = pairs.toDF("digits", "name", "other").union(
        names.select("digits", "name", F.col("name").alias("other")))
    others = nodes.select("digits", F.col("name").alias("other"), F.col("full").alias("other_full"),
                          F.col("node").alias("b"))
    agree = (F.col("full") == "") | (F.col("other_full") == "") | (F.col("full") == F.col("other_full"))
    links = (alike.join(nodes.hint("merge"), ["digits", "name"])
             .join(others.hint("merge"), ["digits", "other"])
             .where(agree).select(F.col("node").alias("a"), "b"))
    groups = connected_components(links).withColumnRenamed("node", "of")
    placed = rows.join(groups.hint("merge"), F.col("node") == F.col("of"), "left").select(
        "cnpj", "documento_socio", F.coalesce("component", "node").alias("person"))
    people = (placed.groupBy("person", "cnpj").agg(F.min(row_id).alias("first"))
              .groupBy("person").agg(F.min("first").alias("pessoa"), F.count(F.lit(1)).alias("empresas")))
    return placed.join(people.hint("merge"), "person").select("cnpj", "documento_socio", "pessoa", "empresas")


def _triples(name: Column) -> Column:
    """Distinct substrings of three characters; shorter names have none."""
    starts = F.when(F.length(name) >= 3, F.sequence(F.lit(1), F.length(name) - 2)) \
        .otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, 3)))


def _marks(triples: Column, half: int) -> Column:
    """64 bits that tell most sets of substrings apart: every substring sets one bit of one half."""
    def add(bits: Column, triple: Column) -> Column:
        place = F.hash(triple).bitwiseAND(127)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63))
        return F.when(F.floor(place / 64) == half, bits.bitwiseOR(bit)).otherwise(bits)

    return F.aggregate(triples, F.lit(0).cast("bigint"), add)


def _alike_pairs(asked: DataFrame, known: DataFrame, tenths: int) -> DataFrame:
    """Names of both sides whose likeness is at least ``tenths``: (``name``, ``id``, ``likeness``).

    Such names share one of the few rarest substrings of each. Their marks differ in no more bits
    than the names in substrings, so nearly all other pairs end inside the join and are never stored.
    """
    def by_rarest(side: DataFrame, key: str, parts: Column) -> DataFrame:
        size = F.size("all")
        rarest = F.slice("all", F.lit(1), size - F.ceil(size * tenths / 10).cast("int") + 1)
        return (side.select(key, size.alias("size"), "low", "high", parts.alias("part"), rarest.alias("rarest"))
                .select(key, "size", "low", "high", "part", F.explode("rarest").alias("triple")))

    # Names with a frequent substring are spread over several tasks.
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    a = by_rarest(asked, "name", parts).alias("a")
    k = by_rarest(known, "id", F.pmod(F.hash("id"), F.lit(SPREAD))).alias("k")
    apart = F.bit_count(F.col("a.low").bitwiseXOR(F.col("k.low"))) \
        + F.bit_count(F.col("a.high").bitwiseXOR(F.col("k.high")))
    near = apart * (10 + tenths) <= (F.col("a.size") + F.col("k.size")) * (10 - tenths)
    pairs = (k.join(a.hint("shuffle_hash"), (F.col("a.triple") == F.col("k.triple"))
                    & (F.col("a.part") == F.col("k.part")) & near)
             .select("name", "id").distinct())
    both = F.size(F.array_intersect("all", "all_known"))
    either = F.size("all") + F.size("all_known") - F.col("both")
    return (pairs.join(asked.select("name", "all"), "name")
            .join(known.select("id", F.col("all").alias("all_known")), "id")
            .withColumn("both", both).where(F.col("both") * 10 >= either * tenths)
            .select("name", "id", (F.col("both") / either).alias("likeness")))


def most_alike(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For every ``name`` in ``asked`` the most alike ``name`` in ``known``: (``name``, ``id``,
    ``likeness``), the smallest ``id`` of equals; names without a match are left out.

    Likeness is the share of three-character substrings that both have. Close matches are sought
    first, and only names without one are compared more widely, so a name that is like very many
    others gives few pairs. Names are printable ASCII, so there are at most 95 ** 3 substrings, and
    their counts are broadcast. No ``id`` has two names.
    """
    sides = [stored_copy(df.withColumn("all", _triples(F.col("name"))).where("size(all) > 0"), "triples")
             for df in (asked.select("name").distinct(), known.groupBy("name").agg(F.min("id").alias("id")))]
    counts = stored_copy(sides[1].select(F.explode("all").alias("triple")).groupBy("triple")
                         .agg(F.count(F.lit(1)).alias("n")), "counts")

    def rarest_first(side: DataFrame, key: str) -> DataFrame:
        ranked = (side.select(key, F.explode("all").alias("triple"))
                  .join(F.broadcast(counts), "triple", "left").groupBy(key)
                  .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)), "triple")))
                       .alias("order")).select(key, F.col("order.triple").alias("all")))
        return stored_copy(ranked.withColumns({"low": _marks(F.col("all"), 0),
                                               "high": _marks(F.col("all"), 1)}), "rarest")

    left, companies = rarest_first(sides[0], "name"), rarest_first(sides[1], "id")
    found = []
    for tenths in TENTHS:
        best = F.min(F.struct((-F.col("likeness")).alias("unlike"), "id")).alias("best")
        found.append(stored_copy(
            _alike_pairs(left, companies, tenths).groupBy("name").agg(best)
            .select("name", F.col("best.id").alias("id"), (-F.col("best.unlike")).alias("likeness")), "alike"))
        left = left.join(found[-1], "name", "left_anti")
    return reduce(DataFrame.unionByName, found)


def match_partner_companies(bronze_partners: DataFrame, silver_companies: DataFrame) -> DataFrame:
    """The registered company whose name is most like that of each partner company without a
    full tax id; null where none is alike enough."""
    unnamed = ~F.coalesce(F.col("documento_socio").rlike("^[0-9]{14}$"), F.lit(False))
    asked = (bronze_partners.where((F.col("tipo_socio") == "1") & F.col("nome_socio").isNotNull() & unnamed)
             .select("cnpj", "documento_socio", "nome_socio", name_text(F.col("nome_socio")).alias("name")))
    known = silver_companies.select(name_text(printable_ascii("razao_social")).alias("name"),
                                    F.col("cnpj").alias("id"))
    best = most_alike(asked, known)
    return asked.join(best, "name", "left").select(
        "cnpj", "documento_socio", "nome_socio", F.col("id").alias("cnpj_candidato"),
        F.col("likeness").alias("semelhanca"))
