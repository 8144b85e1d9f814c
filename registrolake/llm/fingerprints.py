"""Document fingerprints that follow edit distance: Order MinHash in DataFrame functions.

A text is the list of its word k-mers, each numbered by occurrence so that repeats are
different elements. A fingerprint has ``COORDINATES`` parts. Each part orders all
elements by hash, takes the two smallest, puts them back into text order and hashes the
pair; texts agree in a part if they share both elements in the same order, so moving,
inserting or deleting words lowers the agreement.

The orders are rotations of one hash order, each starting at another of evenly spaced
points, so one sort serves all parts and the cost does not grow with their number.
Everything stays in Spark's own expressions and in the row: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_WORDS = 2
COORDINATES = 64

# An element is one long: 36 bits of hash above 28 bits of position in the text. The
# highest position is kept for the marks at which the orders start.
_POSITION_BITS = 28
_LAST = (1 << _POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _hash_part(element: Column) -> Column:
    return F.shiftright(element, _POSITION_BITS)


def _position(element: Column) -> Column:
    return element.bitwiseAND(F.lit(_LAST))


def _element(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_LAST)).bitwiseOR(position.cast("long"))


def _indexes(array: Column) -> Column:
    """0 to the last index of an array that is not empty."""
    return F.sequence(F.lit(0), F.size(array) - 1)


def _kmers(words: Column) -> Column:
    """Elements of a text in hash order, repeats not yet told apart. A text of fewer words
    than a k-mer is one k-mer."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - KMER_WORDS, F.lit(0)))
    hashed = F.transform(starts, lambda i: _element(
        F.xxhash64(*[F.get(words, i + n) for n in range(KMER_WORDS)]), i))
    return F.sort_array(hashed)


def _number_repeats(elements: Column) -> Column:
    """Give the second, third, ... occurrence of a k-mer hashes of their own.

    Equal k-mers are neighbours in hash order, in text order. The first of each run keeps
    its hash; the others are hashed again with their number within the run.
    """
    def same(i: Column, j: Column) -> Column:
        return F.coalesce(_hash_part(F.get(elements, i)) == _hash_part(F.get(elements, j)),
                          F.lit(False))

    firsts = F.filter(elements, lambda x, i: ~same(i, i - 1))

    def numbered() -> Column:
        begins = F.filter(_indexes(elements), lambda i: ~same(i, i - 1) & same(i, i + 1))
        ends = F.filter(_indexes(elements), lambda i: same(i, i - 1) & ~same(i, i + 1))
        repeats = F.flatten(F.zip_with(begins, ends, lambda begin, end: F.transform(
            F.sequence(F.lit(1), end - begin),
            lambda number: _let(F.get(elements, begin + number), lambda x: _element(
                F.xxhash64(_hash_part(x), number), _position(x))))))
        return F.sort_array(F.concat(firsts, repeats))

    last = F.size(elements) - 1
    repeated = F.exists(_indexes(elements), lambda i: (i < last) & same(i, i + 1))
    return F.when(repeated, numbered()).otherwise(elements)


def _parts(elements: Column) -> Column:
    """One hash per starting point, of the next two elements from there in text order."""
    step = (1 << 64) // COORDINATES
    marks = F.array(*[F.lit((i * step - (1 << 63)) | _LAST).cast("long")
                      for i in range(COORDINATES)])

    def pair(first: Column, second: Column) -> Column:
        return F.when(_position(first) <= _position(second),
                      F.hash(_hash_part(first), _hash_part(second))
                      ).otherwise(F.hash(_hash_part(second), _hash_part(first)))

    def parts(merged: Column) -> Column:
        places = F.filter(_indexes(merged), lambda i: _position(F.get(merged, i)) == _LAST)
        size = F.size(elements)
        return F.transform(places, lambda place, n: pair(
            F.get(elements, (place - n) % size), F.get(elements, (place - n + 1) % size)))

    return _let(F.sort_array(F.concat(elements, marks)), parts)


def order_minhash(text: Column) -> Column:
    """Fingerprint of a whole text: an array of ``COORDINATES`` integers.

    Words are what ASCII white space separates. Equal texts have equal fingerprints. A
    null or empty text, or one without words, has the fingerprint of a single empty word.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]+", " ")), " ")
    return _let(words, lambda w: _let(_kmers(w), lambda k: _let(_number_repeats(k), _parts)))


def likeness(a: Column, b: Column) -> Column:
    """Share of parts in which two fingerprints agree, from 0 to 1."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.lit(float(COORDINATES))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits per part."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(
        F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")
