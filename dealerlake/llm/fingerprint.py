"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint (bottom-k sketch) is a sorted array of at most ``size`` distinct 64-bit hashes. It
stands for the set of all shingles: two of them tell how alike their texts are and how much of one
is in the other, one tells how many shingles there are, and fingerprints of parts merge into that
of the whole. Everything is a column expression. Compare fingerprints of the same ``size`` only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.llm.columns import let, words

SIZE = 192


def fingerprint(text: Column, shingle: int = 5, size: int = SIZE) -> Column:
    """The fingerprint of a text, ignoring case and kinds of white space.

    Shorter texts are one shingle. Null, empty and blank texts have an empty fingerprint.
    """
    def shingles(hashes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.greatest(F.size(hashes) - shingle, F.lit(0)))
        # Places after the end of a short text are null, which the hash skips.
        return F.transform(runs, lambda i: F.xxhash64(*[F.get(hashes, i + k)
                                                       for k in range(shingle)]))

    hashed = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    return let(hashed, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
               .otherwise(_smallest(shingles(h), size)))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    spread = F.element_at(sketch, -1).cast("double") / 2.0 ** 64 + 0.5
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(
        (size - 1) / spread)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either text (0 to 1).

    Two texts without words are alike.
    """
    return let(merge(a, b, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1)."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(common / distinct_shingles(a, size), F.lit(1.0)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
