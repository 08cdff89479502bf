"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` neighbouring hashes the
smallest is selected, the rightmost of equal ones. Two texts that share a passage
of ``GRAM + WINDOW - 1`` words or more therefore share a selected hash, and its
positions tell where the passage is in each. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgap.llm.bind import bind

GRAM = 3
WINDOW = 8

# Hash and position share one number: 32 bits of hash above, the position counted down below,
# so that the smallest number is the smallest hash and, of equal ones, the rightmost.
_LOW_BITS = (1 << 32) - 1


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The selected hashes of a text, in order of their places, as an array of numbers.

    ``hashes`` and ``positions`` take it apart. Case and the kind of white space do
    not count. A text of fewer words has one hash; a NULL text counts as an empty
    one, whose hash is that of no word.
    """
    words = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))), r"\s+")

    def grams(each: Column) -> Column:
        starts = F.slice(each, F.lit(1), F.greatest(F.size(each) - (gram - 1), F.lit(1)))
        return F.transform(
            starts,
            lambda first, i: F.xxhash64(first, *(F.get(each, i + n) for n in range(1, gram)))
            .bitwiseAND(F.lit(~_LOW_BITS))
            .bitwiseOR(F.lit(_LOW_BITS) - i),
        )

    def smallest(each: Column) -> Column:
        starts = F.slice(each, F.lit(1), F.greatest(F.size(each) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda _, i: F.array_min(F.slice(each, i + 1, F.lit(window)))))

    return bind(bind(F.transform(words, lambda word: F.xxhash64(word)), grams), smallest)


def hashes(selected: Column) -> Column:
    """The distinct hashes of a fingerprint, as numbers of 32 bits."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftrightunsigned(x, 32)))


def positions(selected: Column) -> Column:
    """Where each selected run of words begins, counted in words from 0."""
    return F.transform(selected, lambda x: (F.lit(_LOW_BITS) - x.bitwiseAND(F.lit(_LOW_BITS))).cast("int"))


def as_text(selected: Column) -> Column:
    """The hashes in order of their places, eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes(selected), lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1."""
    return bind(
        F.struct(hashes(one).alias("a"), hashes(other).alias("b")),
        lambda x: bind(
            F.size(F.array_intersect(x["a"], x["b"])), lambda both: both / (F.size(x["a"]) + F.size(x["b"]) - both)
        ),
    )
