"""Fingerprints of documents that do not depend on the order of their paragraphs.

Every paragraph (a line of text) is hashed to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2^32.  Adding or removing a
paragraph therefore adds or subtracts its vector (``plus``, ``minus``), without
reading the rest of the text.  A vector has three parts:

* eight lanes hashed from the whole paragraph, by which documents are told apart;
* the number of its word pairs;
* sixty-four lanes that count the set bits of its word pairs' hashes.  These make two
  fingerprints comparable: ``likeness`` estimates the cosine between the word pairs of
  two documents.

Everything is DataFrame and column functions.  Null texts count as empty, and an empty
text is one empty paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EQUAL_LANES = 8
BITS = 64
_MODULUS = 1 << 32


def plus(a: Column, b: Column) -> Column:
    """The fingerprint lanes of two documents put together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % _MODULUS)


def minus(a: Column, b: Column) -> Column:
    """The lanes of a document ``a`` after the paragraphs of ``b`` are removed."""
    return F.zip_with(a, b, lambda x, y: (x - y + _MODULUS) % _MODULUS)


def as_text(lanes: Column) -> Column:
    """The lanes as lowercase hexadecimal digits, eight for each."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``lanes`` (array of longs) for each document; ``keys`` must tell documents apart.

    Documents that are already dealt out by one of the keys are not shuffled again.
    """
    paragraphs = docs.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("paragraph"))
    words = F.filter(F.split("paragraph", r"\s+"), lambda w: w != "")
    paired = paragraphs.select(
        *keys,
        F.xxhash64(F.lit(1), "paragraph").alias("one"),
        F.xxhash64(F.lit(2), "paragraph").alias("two"),
        words.alias("words"),
    )
    # Each word with the one after it; the last stands alone.
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    rows = paired.select(*keys, "one", "two", F.posexplode_outer(pairs).alias("place", "pair"))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    equal = [F.when(first, F.xxhash64(F.lit(i), "one", "two").bitwiseAND(_MODULUS - 1)).otherwise(F.lit(0)) for i in range(EQUAL_LANES)]
    # Two counters of 32 bits share a long: bit i and bit i + 32 of the hashes.
    halves = F.lit((1 << 32) | 1)
    bits = [F.shiftrightunsigned("pair", i).bitwiseAND(halves) for i in range(BITS // 2)]
    sums = rows.groupBy(*keys).agg(
        *(F.sum(x).alias(f"e{i}") for i, x in enumerate(equal)),
        F.count("pair").alias("n"),
        *(F.coalesce(F.sum(x), F.lit(0)).alias(f"b{i}") for i, x in enumerate(bits)),
    )
    low = [F.col(f"b{i}").bitwiseAND(_MODULUS - 1) for i in range(BITS // 2)]
    high = [F.shiftrightunsigned(f"b{i}", 32) for i in range(BITS // 2)]
    return sums.select(*keys, F.array(*(F.col(f"e{i}") % _MODULUS for i in range(EQUAL_LANES)), F.col("n") % _MODULUS, *low, *high).alias("lanes"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their lanes, from 0 to 1; equal lanes give 1.

    It estimates the cosine between the counts of their word pairs, with a standard error of about 1/8.
    """

    def centred(lanes: Column) -> Column:
        n = F.element_at(lanes, EQUAL_LANES + 1)
        return F.transform(F.slice(lanes, EQUAL_LANES + 2, BITS), lambda c: (2 * c - n).cast("double"))

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda s, y: s + y)

    x, y = centred(a), centred(b)
    size = F.sqrt(total(F.transform(x, lambda v: v * v)) * total(F.transform(y, lambda v: v * v)))
    cosine = total(F.zip_with(x, y, lambda v, w: v * w)) / F.nullif(size, F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))
