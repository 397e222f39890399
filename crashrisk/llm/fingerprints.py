"""Fingerprints of documents that grow with their length: every shingle hash below a fixed threshold.

A shingle is five consecutive words. Keeping the same fixed fraction of all
hashes, instead of a fixed number, lets fingerprints of very unequal documents be
compared: the shares of common hashes estimate how alike two texts are and how
much of one lies in the other. Fingerprints of a text's parts merge by union.
All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.timestamps import let

SHINGLE_WORDS = 5
#: One hash of this many is kept.
KEPT_OF = 4
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def with_sketch(df: DataFrame, text_col: str, sketch_col: str) -> DataFrame:
    """``df`` with ``sketch_col``: ``hashes``, the sorted distinct hashes (63 bits) below the threshold, and ``least``, the smallest of all.

    Capitals count as small letters. A text of fewer than five words is one
    shingle; null texts and texts without words have no hashes and a null ``least``.
    A short text may have nothing below the threshold; ``least`` still tells such texts apart.
    """

    def of_words(words: Column) -> Column:
        first = F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(first, lambda h, i: F.shiftrightunsigned(F.xxhash64(h, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))), 1))

    def kept(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < 2**63 // KEPT_OF)
        return F.struct(F.array_sort(F.array_distinct(low)).alias("hashes"), F.array_min(hashes).alias("least"))

    trimmed = F.btrim(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_WHITE_SPACE))
    words = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    shingles = F.when(trimmed == "", F.array().cast("array<long>")).otherwise(let(words, of_words))
    return df.withColumn(sketch_col, let(shingles, kept))


def fingerprint(sketch: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits for each hash, or for the smallest one of all if none is below the threshold."""
    hashes = F.when(F.size(sketch["hashes"]) > 0, sketch["hashes"]).otherwise(F.array_compact(F.array(sketch["least"])))
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of both texts that they have in common.

    Of two texts without a hash below the threshold, those with the same smallest hash count as equal (1), others as different (0).
    """
    common = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    every = F.size(a["hashes"]) + F.size(b["hashes"]) - common
    return F.when(every > 0, common / every).otherwise(a["least"].eqNullSafe(b["least"]).cast("double"))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of a text's shingles that another has too; 1 if the first has none, null if none of them is below the threshold."""
    n = F.size(part["hashes"])
    return F.when(n > 0, F.size(F.array_intersect(part["hashes"], whole["hashes"])) / n).when(part["least"].isNull(), 1.0)
