"""Document fingerprints by one-permutation MinHash.

All word shingles are hashed once. The hash's upper bits name a bin, each bin
keeps its smallest hash, and empty bins borrow from a non-empty bin chosen by
their own fixed random sequence, the same in every document. Only the lowest
bits of each bin are stored; comparisons correct for bins that agree by
chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.llm.expressions import let

BINS, BITS = 128, 8
_TRIES = 12
_BLANK = " \t\n\x0b\x0c\r"
#: The boundaries of the id ranges stand in the query plan, so their number is limited; larger tables get larger ranges.
MOST_RANGES = 2_000


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - (BINS.bit_length() - 1)).cast("int")


def shingles(text: Column, size: int = 5) -> Column:
    """Hashes of every run of ``size`` words; a shorter text gives one, a text without words none."""
    split = F.split(F.btrim(text, F.lit(_BLANK)), "[ \\t\\n\\x0B\\f\\r]+")
    hashes = F.transform(split, lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, size))))
    return F.when(F.btrim(text, F.lit(_BLANK)) != "", runs).otherwise(F.array().cast("array<bigint>"))


def signature(text: Column) -> Column:
    """Low-order bits of all bins (array of ``BINS`` small numbers; empty for texts without words)."""
    def first_of_bins(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1))))

    def filled(kept: Column) -> Column:
        placed = let(F.transform(kept, _bin), lambda at: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda b: F.get(kept, (F.array_position(at, b) - 1).cast("int"))))
        return let(placed, lambda bins: F.transform(bins, lambda x, b: F.coalesce(
            x,
            *[F.get(bins, F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)],
            # Hardly any bin is filled: the same random order, evaluated over the few that are.
            F.array_min(F.transform(kept, lambda y: F.struct(F.xxhash64(b, _bin(y)), y.alias("y"))))["y"])))

    packed = let(F.sort_array(shingles(text)), lambda s: let(first_of_bins(s), filled))
    return F.when(F.btrim(text, F.lit(_BLANK)) != "", F.transform(packed, lambda x: x.bitwiseAND((1 << BITS) - 1).cast("smallint")))


def packed_hex(bins: Column) -> Column:
    """The stored form: ``BITS`` bits of each bin as hexadecimal digits."""
    digits = F.transform(bins, lambda x: F.lpad(F.lower(F.hex(x)), BITS // 4, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two signatures.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 1.0 / (1 << BITS)
    corrected = F.greatest((equal - chance) / (1 - chance), F.lit(0.0))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(corrected)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Adds ``signature`` (to compare) and ``fingerprint`` (to store) of the whole text.

    Equal texts have equal fingerprints. Null, empty and blank texts have a
    null signature and an empty fingerprint. Input columns of these names are
    replaced.
    """
    docs = docs.drop("signature", "fingerprint")
    return (docs.withColumn("signature", signature(F.coalesce(F.col("text"), F.lit(""))))
            .withColumn("fingerprint", packed_hex(F.col("signature"))))


def with_next_document(docs: DataFrame, columns: list[str], rows_together: int = 5_000) -> DataFrame:
    """Adds ``next_<column>`` of the document with the next smaller ``doc_id``; the smallest is followed by the largest.

    Documents are dealt into ranges of ids, each ordered on its own; the
    first document of a range also visits the range before it, so no task
    sees more than its range. A null id stands after all others; rows that
    share an id are ordered by their text.
    """
    keyed = docs.withColumn("_at", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    ranges = min(MOST_RANGES, max(1, keyed.count() // rows_together))
    found = keyed.agg(F.percentile_approx("_at", [i / ranges for i in range(1, ranges)] or [1.0], 10 * ranges + 100),
                      F.max("_at")).first()
    tops = sorted({*(found[0] or []), found[1]} - {None})  # largest id of each range
    if not tops:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    top = F.array_position(F.array(*[F.lit(t) for t in tops]), F.col("_at")).cast("int")
    home = F.size(F.filter(F.array(*[F.lit(t) for t in tops]), lambda t: t < F.col("_at")))
    places = F.when(top > 0, F.array(F.struct(home.alias("range"), F.lit(False).alias("visits")),
                                     F.struct((top % len(tops)).alias("range"), F.lit(True).alias("visits")))
                    ).otherwise(F.array(F.struct(home.alias("range"), F.lit(False).alias("visits"))))
    window = Window.partitionBy("_place.range").orderBy("_place.visits", F.desc("_at"), F.xxhash64("text"))
    return (keyed.withColumn("_place", F.explode(places))
            .withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
            .where(~F.col("_place.visits")).drop("_at", "_place"))
