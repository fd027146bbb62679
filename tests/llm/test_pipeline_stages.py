"""Each stage of the corpus pipeline on documents made up for the test, and on none."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(12)


def prose(n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], DOCS).repartition(3)


def ids(docs):
    return sorted(row["doc_id"] for row in docs.select("doc_id").collect())


@pytest.fixture
def folder(spark, tmp_path):
    """A data folder with labels for good and bad documents and one benchmark item."""
    good = [(i, "the cat sat on the mat and looked out of the window " + prose(9)) for i in range(40)]
    bad = [(100 + i, "buy buy cheap pills click here now winner " * 2 + prose(5)) for i in range(40)]
    item = prose(20)
    documents(spark, [*good, *bad]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, _ in [*good, *bad]], "doc_id long, quality long, toxic long") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), item


def test_rejected_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    kept = pipeline.keep_good_quality(spark, docs, folder[0])
    assert kept.columns == docs.columns and ids(kept) == list(range(40))


def test_one_of_equal_texts_stays(spark):
    rows = [(3, "a  b"), (1, "a b"), (2, "a b"), (2, "a b"), (5, None), (4, ""), (6, "c"), (6, "c")]
    docs = documents(spark, rows)
    kept = pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [1, 4, 6]


def test_one_of_near_copies_stays(spark):
    words = prose(100).split()
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(words[:98])), (3, prose(100)), (4, " ".join(words[2:]))])
    kept = pipeline.keep_one_near_copy(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [1, 3]


def test_documents_with_a_benchmark_item_go(spark, folder):
    data_dir, item = folder
    docs = documents(spark, [(1, prose(50)), (2, f"{prose(30)} {item} {prose(30)}"), (3, item[:40])])
    kept = pipeline.keep_unleaked(spark, docs, data_dir)
    assert kept.columns == docs.columns and ids(kept) == [1, 3]


def test_stages_pass_empty_tables_on(spark, folder):
    docs = documents(spark, [(1, "gone")]).filter("doc_id > 1")
    for _, stage in pipeline.STAGES:
        rows = stage(spark, docs, folder[0])
        assert rows.count() == 0
