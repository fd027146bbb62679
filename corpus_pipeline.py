"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its rows
are written and read again before the next stage, so a stage that fails can be
run again from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.llm.benchmark_leaks import benchmark_leaks
from mediaspend.llm.common import split_by_keys, stored
from mediaspend.llm.exact_copies import exact_copies
from mediaspend.llm.near_copies import near_copies
from mediaspend.llm.packing import pack
from mediaspend.llm.quality import fit_quality, with_quality
from mediaspend.llm.queries import GOOD_SCORE, read


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``.

    Only documents that may be among them are shuffled; the rest are told apart
    where they are read.
    """
    ids = stored(ids.select("doc_id").distinct(), "dropped-ids")
    suspects, others = split_by_keys(docs, ids, "doc_id")
    return others.unionByName(suspects.join(ids, "doc_id", "left_anti").select(*docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return with_quality(docs, model).filter(F.col("score") >= GOOD_SCORE).drop("score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts.

    An id on several rows with equal texts is one document.
    """
    marked = exact_copies(docs).groupBy("doc_id").agg(F.count("*").alias("_rows"), F.max("kept").alias("_kept"))
    marked = stored(marked.filter("_rows > 1 OR NOT _kept"), "exact-copies")
    suspects, others = split_by_keys(docs, marked, "doc_id")
    kept = suspects.join(marked, "doc_id", "left").filter("_kept IS NULL OR _kept")
    return others.unionByName(kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return _without(docs, near_copies(docs).filter("doc_id != class_id"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, benchmark_leaks(docs, read(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", keep_unleaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
