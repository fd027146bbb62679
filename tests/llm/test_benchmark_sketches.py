"""The search for benchmark items against every item compared with every document."""

import random

import pytest
from pyspark.sql import functions as F

from mediaspend.llm.benchmark_leaks import benchmark_leaks, hashes_to_share, sketch


def _runs(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("bins", [4.0, 0.5])
def test_finds_what_brute_force_finds(spark, bins):
    rng = random.Random(3)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    # Made-up items of 3 to 150 words, some of which stand in documents, whole or with words changed.
    items = [(i, words(rng.choice([3, 5, 6, 9, 12, 13, 20, 60, 150]))) for i in range(60)]
    docs = []
    for doc_id in range(150):
        text = words(rng.choice([0, 4, 30, 300, 6000]))
        for _, item in rng.sample(items, 2):
            copy = [word if rng.random() > rng.choice([0, 0.03]) else "changed" for word in item]
            at = rng.randint(0, len(text))
            text[at:at] = copy
        docs.append((doc_id, " ".join(text)))
    docs += [(150, None), (151, ""), (None, " ".join(items[0][1])), docs[0]]
    items = [(i, " ".join(item)) for i, item in items] + [(60, None)]
    expected = {}
    for item_id, item in items:
        runs = _runs(item)
        for doc_id, text in docs:
            shared = len(runs & _runs(text))
            if doc_id is not None and runs and shared >= 0.8 * len(runs):
                expected[doc_id, item_id] = (len(runs), shared)
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"), bins=bins).collect()
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id): (r.item_shingles, r.shared_shingles) for r in found} == expected
    assert len(found) == len(expected)


def test_a_sketch_holds_the_least_hash_of_each_bin(spark):
    rng = random.Random(4)
    sets = [[rng.randrange(-2 ** 63, 2 ** 63) for _ in range(n)] for n in (0, 1, 5, 64, 1000)]
    rows = spark.createDataFrame([(values,) for values in sets], "hashes array<long>")
    for values, kept in rows.select("hashes", sketch(F.col("hashes"), 0.25)).collect():
        bits = max(1, (max(len(values), 1) - 1).bit_length() - 2)
        least = {}
        for value in sorted(values, reverse=True):
            least[value >> (64 - bits)] = value
        assert kept == sorted(least.values())


def test_short_items_need_denser_sketches():
    assert hashes_to_share(4.0, 1e-6) == 7
    assert hashes_to_share(0.5, 1e-6) > 20
