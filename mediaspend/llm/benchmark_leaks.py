"""Benchmark decontamination: short test items found inside long documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import possible_matches, stored, text_or_empty


def shingles(text: str, size: int) -> Column:
    """Distinct hashes of the runs of ``size`` words in a text column.

    Words are runs of letters and digits in lower case.
    """
    def runs(words: Column) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(size))))

    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The outer transform binds the words to a name, so they are split once per text.
    return F.array_distinct(F.get(F.transform(F.array(words), runs), F.lit(0)))


def sketch(hashes: Column, bins: float) -> Column:
    """One-permutation MinHash of a set of hashes: the least hash of each bin.

    Sets are partitioned by size, each partition reaching to twice the size of
    the one before, and get ``bins`` bins for each hash of its largest sets.
    So a hash has the same chance to stay in the sketch of a short document and
    of a very long one.
    """
    def least(ordered: Column) -> Column:
        bits = F.greatest(F.ceil(F.log2(F.size(ordered) * F.lit(float(bins)))), F.lit(1)).cast("int")

        def of_bins(shift: Column) -> Column:
            def bin_of(value: Column) -> Column:
                return F.call_function("shiftright", value, shift)
            return F.filter(ordered, lambda value, at: (at == 0) | (
                bin_of(value) != bin_of(F.get(ordered, at - 1))))

        return F.get(F.transform(F.array(64 - bits), of_bins), F.lit(0))

    return F.get(F.transform(F.array(F.sort_array(hashes)), least), F.lit(0))


def hashes_to_share(bins: float, missed: float) -> int:
    """How many hashes a document must share with an item for its sketch to hold one, but for a chance of ``missed``."""
    displaced = 1 - bins * (1 - math.exp(-1 / bins))
    return math.ceil(math.log(missed) / math.log(displaced))


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
                    max_broadcast: int = 2_000_000, bins: float = 4.0, missed: float = 1e-6) -> DataFrame:
    """Find documents that contain a benchmark item.

    Documents are partitioned by size and sketched by MinHash (:func:`sketch`).
    Of each item so many of its smallest hashes are looked up in the sketches
    that a document containing it at the ``threshold`` goes unnoticed with a
    chance of at most about ``missed``.  Items too short for that, under 9
    shingles by default, are looked up among all hashes of the documents, which
    misses none.  The exact share of the item's shingles then decides.  Fewer
    ``bins`` make shorter sketches and more items too short for them.  Items are
    broadcast up to ``max_broadcast`` shingles in all, and joined by shuffle
    beyond.

    Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and ``containment``.  Texts of fewer
    than ``shingle_words`` words, NULL ones included, contain nothing and are
    never found.  Repeated documents and items give one row per pair of ids;
    rows with a NULL id are skipped.
    """
    texts = docs.select(F.col("doc_id"), text_or_empty("text").alias("text")).filter("doc_id IS NOT NULL")
    tests = items.select(F.col("item_id"), text_or_empty("text").alias("text")).filter("item_id IS NOT NULL")
    tests = stored(tests.select("item_id", shingles("text", shingle_words).alias("shingles")), "test-items")
    tests = tests.filter("size(shingles) > 0").withColumn(
        "needed", F.ceil(F.size("shingles") * threshold - 1e-9).cast("int"))
    enough = hashes_to_share(bins, missed)
    short = F.col("needed") < enough
    total, n_short = tests.agg(F.sum(F.size("shingles")), F.count_if(short)).first()
    small = F.broadcast if (total or 0) <= max_broadcast else (lambda rows: rows)

    def sharing(hashes: Column, wanted: DataFrame, shared: int) -> DataFrame:
        """Documents and items with a common hash, looking up ``shared`` more of an item's than may be missing."""
        values = wanted.select("item_id", F.explode(F.slice(
            F.array_sort("shingles"), 1, F.size("shingles") - F.col("needed") + shared)).alias("shingle"))
        return texts.select("doc_id", F.explode_outer(hashes).alias("shingle")).join(
            small(values), "shingle").select("doc_id", "item_id")

    hashes = shingles("text", shingle_words)
    candidates = sharing(sketch(hashes, bins), tests.filter(~short), enough)
    if n_short:
        candidates = candidates.unionByName(sharing(hashes, tests.filter(short), 1))
    candidates = stored(candidates.distinct(), "leak-candidates")

    suspects = possible_matches(texts, candidates, "doc_id").select(
        "doc_id", shingles("text", shingle_words).alias("shingles"))
    shared = F.size(F.array_intersect("shingles", "test_shingles"))
    pairs = (
        suspects.join(candidates, "doc_id")
        .join(small(tests.withColumnRenamed("shingles", "test_shingles")), "item_id")
        .select("doc_id", "item_id", "needed", F.size("test_shingles").alias("item_shingles"),
                shared.alias("shared_shingles"))
        .filter("shared_shingles >= needed")
    )
    return pairs.groupBy("doc_id", "item_id").agg(
        F.max("item_shingles").alias("item_shingles"), F.max("shared_shingles").alias("shared_shingles"),
        F.max(F.col("shared_shingles") / F.col("item_shingles")).alias("containment"))
