"""Fingerprints against exact similarities, on texts made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from mediaspend.llm.fingerprints import as_text, likeness, with_fingerprints


def runs(text, size=5):
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", text or "") if word]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("old"))
    return with_fingerprints(rows)


def test_likeness_is_near_the_exact_similarity(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(9999)}é" for _ in range(n)]
    texts = []
    for length in (3, 5, 6, 12, 40, 150, 600, 3000):
        for share in (0, 0.1, 0.5, 0.9, 1):
            base = words(length)
            texts += [" ".join(base), " ".join(base[:int(length * share)] + words(length - int(length * share)))]
    signed = fingerprints(spark, texts)
    other = signed.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("next"))
    found = signed.where("doc_id % 2 = 0").join(other, "doc_id").select(
        "doc_id", likeness(F.col("fingerprint"), F.col("next")).alias("near")).collect()
    errors = []
    for row in found:
        a, b = runs(texts[row["doc_id"]]), runs(texts[row["doc_id"] + 1])
        errors.append(row["near"] - len(a & b) / len(a | b))
    assert len(errors) == len(texts) / 2
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors)) / len(errors) < 0.03


@pytest.mark.parametrize("a, b, same", [
    ("one two  three\tfour five six", " one two three four\nfive six ", True), (None, "", True), ("", " \n", True),
    ("one", "two", False), ("a b c d e f", "b a c d e f", False), ("", "a", False)])
def test_equal_words_have_equal_fingerprints(spark, a, b, same):
    first, second = [row["text"] for row in fingerprints(spark, [a, b]).orderBy("doc_id").select(
        as_text(F.col("fingerprint")).alias("text")).collect()]
    assert re.fullmatch("[0-9a-f]{256}", first) and (first == second) == same


def test_rows_are_judged_one_by_one(spark):
    assert fingerprints(spark, []).count() == 0
    long_text = "word " * 200_000
    signed = fingerprints(spark, [long_text, "word " * 7, long_text])
    assert signed.columns == ["doc_id", "text", "fingerprint"]
    assert signed.select("fingerprint").distinct().count() == 1
