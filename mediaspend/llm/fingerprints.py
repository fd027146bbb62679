"""Document fingerprints: one-permutation MinHash with optimal densification.

Every run of words is hashed once.  The highest bits of a hash choose one of
256 bins, and the smallest hash of each bin stands for the document there.  A
bin that no hash falls into borrows from a filled one, drawn by the bin's own
sequence of random probes, so empty bins do not copy each other and two
documents borrow alike.  Of each bin only 4 bits are kept: 128 bytes a document,
packed in 16 numbers.

Everything is a column expression, so fingerprints are computed where the text
is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import WHITE, text_or_empty

BINS = 256
#: Bits kept of each bin, and how many bins one packed number holds.
BITS, PER_NUMBER = 4, 16
#: Bits of a hash below those that choose its bin; all of them set marks an empty bin.
_REST = (1 << 56) - 1
#: Random probes of an empty bin before its order over all filled bins is worked out.
PROBES = 8


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def run_hashes(text: Column, size: int) -> Column:
    """Hash of every run of ``size`` words; a shorter text is one run."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), f"[{WHITE}]+")
    # Missing words do not change a hash, so the first run of a short text is all of it.
    return bound(words, lambda w: F.slice(
        F.transform(w, lambda word, at: F.xxhash64(word, *[F.get(w, at + k) for k in range(1, size)])),
        F.lit(1), F.greatest(F.lit(1), F.size(w) - (size - 1))))


def bin_values(hashes: Column) -> Column:
    """The smallest hash in each bin, NULL for an empty bin.

    Sorted hashes stand bin by bin, smallest first.  One marker per bin, larger
    than any hash there, makes every bin appear.
    """
    markers = F.lit([(b << 56) | _REST for b in range(-BINS // 2, BINS // 2)])
    bin_of = lambda h: F.shiftright(h, 56)
    firsts = bound(F.sort_array(F.concat(hashes, markers)), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))
    return F.transform(firsts, lambda h: F.when(h.bitwiseAND(F.lit(_REST)) != F.lit(_REST), h))


def densified(values: Column) -> Column:
    """The bins with every empty one filled from the first filled bin that its probes meet.

    The first probes are looked up one by one.  Where they all fail, as in very
    short texts, the filled bin with the smallest hash for this bin is taken,
    which is what probing on in a random order would find.
    """
    def fill(v: Column) -> Column:
        filled = F.filter(F.transform(v, lambda x, i: F.struct(i.alias("bin"), x.alias("value"))),
                          lambda b: b["value"].isNotNull())
        return bound(filled, lambda f: F.transform(v, lambda own, i: F.coalesce(
            own,
            *[F.get(v, F.pmod(F.xxhash64(i, F.lit(-probe)), F.lit(BINS)).cast("int")) for probe in range(1, PROBES + 1)],
            F.array_min(F.transform(f, lambda b: F.struct(
                F.xxhash64(i, b["bin"]).alias("turn"), b["value"].alias("value"))))["value"])))

    return bound(values, fill)


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """The fingerprint of a text: 16 numbers that hold 4 bits of each of 256 bins.

    Texts with the same words have the same fingerprint.  NULL and empty texts
    have no words and share one.
    """
    # Each bin keeps bits from another place of its hash, so one hash that many bins share does not count as one.
    kept = lambda h, i: F.call_function("shiftrightunsigned", h, i % (56 - BITS)).bitwiseAND(F.lit((1 << BITS) - 1))
    bits = F.transform(densified(bin_values(run_hashes(text_or_empty(text), shingle_words))), kept)
    numbers = F.sequence(F.lit(0), F.lit(BINS // PER_NUMBER - 1))
    return bound(bits, lambda v: F.transform(numbers, lambda n: F.aggregate(
        F.slice(v, n * PER_NUMBER + 1, PER_NUMBER), F.lit(0).cast("long"),
        lambda packed, value: F.shiftleft(packed, BITS).bitwiseOR(value))))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.lower(F.hex(n)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Bins of unlike texts agree in their 4 bits by chance once in 16 times; the
    share of equal bins is corrected for that.
    """
    def differing(x: Column) -> Column:
        any_bit = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(any_bit, 2))
        return F.bit_count(any_bit.bitwiseAND(F.lit(0x1111111111111111)))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda n, d: n + d)
    return F.greatest(F.lit(0.0), 1 - unequal / BINS / (1 - 2.0 ** -BITS))


def with_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add the ``fingerprint`` of every whole text.

    Rows are judged one by one, so repeated rows, NULL ids and other columns
    make no difference; a ``fingerprint`` column that is there already is
    replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), shingle_words))
