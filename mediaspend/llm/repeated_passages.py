"""Substring deduplication: passages of words that occur more than once are removed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import split_by_keys, stored, text_or_empty, with_group_totals
from mediaspend.llm.rolling import anchors, covered, runs, window_hashes, word_values

Values = Callable[[bytes], np.ndarray]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Documents with a ``key`` that a second reading of the table gives again."""
    text = text_or_empty("text")
    return docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))


def copies_of_texts(texts: DataFrame) -> DataFrame:
    """For each key the ``first`` key with the same text, and whether the text is ``copied``."""
    rows = stored(texts.select("key", F.md5("text").alias("digest")), "text-digests")
    grouped = with_group_totals(rows, ["digest"], "key")
    return stored(grouped.groupBy("key").agg(
        F.min("first_member").alias("first"), F.max(F.col("group_size") > 1).alias("copied")), "text-copies")


def shared_anchors(texts: DataFrame, copies: DataFrame, values: Values, window: int, gram: int) -> DataFrame:
    """Places of anchors that occur more than once, per distinct text: ``key`` and ``places``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                found, hashes = [], []
                for text in part["text"]:
                    places, grams = anchors(values(text.encode("utf-8", "replace")), window, gram)
                    # Anchors never move back, so equal places are neighbours.
                    found.append(places[np.diff(places, prepend=-1) > 0])
                    hashes.append(grams[found[-1]])
                yield pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), [len(f) for f in found]),
                                    "place": np.concatenate(found), "anchor": np.concatenate(hashes).view(np.int64)})

    found = stored(texts.select("key", "text").mapInPandas(find, "key long, place int, anchor long"), "anchors")
    distinct = found.join(copies.filter("first = key").select("key"), "key", "left_semi")
    return (
        with_group_totals(distinct, ["anchor"], "key").filter("group_size > 1")
        .groupBy("key").agg(F.collect_set("place").alias("places"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35, gram: int = 11) -> DataFrame:
    """Remove every word covered by a window of words that also starts elsewhere.

    Windows of ``window`` words are compared by Rabin-Karp hashes, which Spark
    counts over the whole corpus.  Windows that occur once are most of all and
    need no counting when nothing inside them repeats: each window has an
    anchor, its run of ``gram`` words with the smallest hash, and equal windows
    have equal anchors.  So the anchors are counted first, and only windows
    whose anchor occurs again are.  Of texts that are copies of each other one
    is searched, and all of its windows count as repeated.  Touching windows
    merge into maximal spans.

    Words are separated by ASCII white space.  Returns one row per document:
    ``doc_id``, ``n_words``, ``removed`` (spans of word numbers, ``start`` and
    ``end``) and ``kept_text`` (the other words joined by one space).  NULL and
    empty texts have no words; texts shorter than a window stay whole.
    Documents that occur twice are copies of each other.
    """
    texts = keyed_texts(docs)
    copies = copies_of_texts(texts)
    places = stored(shared_anchors(texts, copies, word_values, window, gram), "anchor-places")

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, repeated in zip(batch["key"], batch["text"], batch["places"]):
                values = word_values(text.encode("utf-8", "replace"))
                starts = np.flatnonzero(np.isin(anchors(values, window, gram)[0], repeated))
                yield pd.DataFrame({"key": key, "start": starts,
                                    "hash": window_hashes(values, window)[starts].view(np.int64)})

    windows = stored(split_by_keys(texts, places, "key")[0].join(places, "key").select("key", "text", "places")
                     .mapInPandas(hash_windows, "key long, start int, hash long"), "windows")
    starts = (
        with_group_totals(windows, ["hash"], "key").filter("group_size > 1")
        .groupBy("key").agg(F.collect_set("start").alias("starts"))
    )
    spans = stored(
        copies.filter("copied").select("key", "copied").join(starts, "key", "full")
        .select("key", F.coalesce("copied", F.lit(False)).alias("copied"), "starts"), "repeated-windows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, copied, found in zip(batch["text"], batch["copied"], batch["starts"]):
                words = text.encode("utf-8", "replace").split()
                if copied is True:
                    gone = np.full(len(words), len(words) >= window)
                else:
                    gone = covered(np.array([] if found is None else found, np.int64), window, len(words))
                kept = b" ".join(word for word, out in zip(words, gone.tolist()) if not out) if gone.any() \
                    else b" ".join(words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in runs(gone)], kept.decode()))
            batch[["n_words", "removed", "kept_text"]] = pd.DataFrame(rows, index=batch.index, dtype=object)
            yield batch[["doc_id", "n_words", "removed", "kept_text"]]

    near, far = split_by_keys(texts, spans, "key")
    rows = near.join(spans, "key", "left").unionByName(far, allowMissingColumns=True).select(
        "doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "starts")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {id_type}, n_words long, "
                                 "removed array<struct<start: long, end: long>>, kept_text string")
