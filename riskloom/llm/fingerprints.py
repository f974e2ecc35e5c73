"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

A sketch holds the distinct hashes of a text's word shingles that fall below
`fraction` of the 64-bit range, so its size grows with the text.  Two sketches
therefore compare texts of very unequal length without bias: the share of one
sketch found in the other estimates how much of that text the other contains.
Sketches merge: the sketch of a collection is the union of its texts' sketches.

Short texts: fewer words than a shingle make one shingle of all words.  When no
hash falls below the threshold, the smallest one is kept, so only a text without
words has an empty sketch.  Equal texts always have equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.expressions import let, windows, word_hashes

WORDS = 5
FRACTION = 1 / 8


def _thin(hashes: Column, fraction: float) -> Column:
    """Sorted distinct hashes below the threshold, or else the smallest."""
    limit = F.lit(int(-(2**63) + fraction * 2**64))
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
    return let(low, lambda s: F.when((F.size(s) > 0) | (F.size(hashes) == 0), s).otherwise(F.array(F.array_min(hashes))))


def sketch(text: Column, width: int = WORDS, fraction: float = FRACTION) -> Column:
    """The sketch of a text, an ascending array of hashes; null counts as empty."""

    def shingled(hashes: Column) -> Column:
        few = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashes) < width, few).otherwise(windows(hashes, width))

    return let(word_hashes(text), lambda h: let(shingled(h), lambda s: _thin(s, fraction)))


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of both texts together."""
    return let(F.array_union(a, b), lambda both: _thin(both, fraction))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles in both texts among those in either; 1 for two empty sketches."""
    both = F.size(F.array_intersect(a, b))
    return F.when(a == b, F.lit(1.0)).otherwise(both / (F.size(a) + F.size(b) - both))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of `part` that `whole` has too; 1 for an empty part."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(hashes: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def fingerprints(docs: DataFrame, width: int = WORDS, fraction: float = FRACTION) -> DataFrame:
    """doc_id and sketch of every document; repeated rows stay repeated."""
    return docs.select("doc_id", sketch(F.col("text"), width, fraction).alias("sketch"))
