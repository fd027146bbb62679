"""N-gram Jaccard join: near copies found by MinHash with Bayesian pruning."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import groups_of, split_by_keys, stored, with_group_totals
from mediaspend.llm.repeated_passages import copies_of_texts, keyed_texts
from mediaspend.llm.rolling import mixed, window_hashes, word_values

#: A signature has BANDS x ROWS values; documents that agree in a whole band are candidates.
BANDS, ROWS = 16, 4
#: Values compared between two looks at a pair's chances.
STEP = 8
_SALTS = np.random.default_rng(44).integers(0, 1 << 64, BANDS * ROWS, np.uint64)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of words; a shorter text is one run."""
    values = word_values(text.encode("utf-8", "replace"))
    return np.unique(window_hashes(values, max(1, min(words, len(values)))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the permutations."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096, None] ^ _SALTS
        part *= np.uint64(0x9E3779B97F4A7C15)
        part ^= part >> np.uint64(29)
        part *= np.uint64(0xBF58476D1CE4E5B9)
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


@lru_cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each step, the fewest equal values with which a pair keeps a chance.

    With every similarity as likely as any other before the first look, the
    chance that a pair with m of n equal values reaches the threshold is the
    upper tail of a beta distribution, here in its binomial form.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(m + 1))

    return tuple(next(m for m in range(n + 1) if chance(m, n) >= tolerance)
                 for n in range(STEP, BANDS * ROWS + 1, STEP))


def likely_pairs(signatures: np.ndarray, side: np.ndarray, band: int, threshold: float,
                 tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may reach the threshold and first agree in this band.

    Rows of both sides are paired with each other; rows of one side alone are
    paired among themselves.  A few values are compared at a time, and texts
    whose pairs have all lost their chance are left out of the next look.
    """
    if side.any() and not side.all():
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alive = np.ones((len(left), len(right)), bool)
    else:
        left = right = np.arange(len(side))
        alive = np.triu(np.ones((len(left), len(left)), bool), 1)

    def agree(value: int) -> np.ndarray:
        return signatures[left, value][:, None] == signatures[right, value]

    for first in range(0, band * ROWS, ROWS):
        alive &= ~np.logical_and.reduce([agree(value) for value in range(first, first + ROWS)])
    equal = np.zeros(alive.shape, np.uint8)
    for step, least in enumerate(least_matches(threshold, tolerance)):
        rows, columns = alive.any(axis=1), alive.any(axis=0)
        if not (rows.all() and columns.all()):
            left, right = left[rows], right[columns]
            alive, equal = alive[rows][:, columns], equal[rows][:, columns]
        for value in range(step * STEP, (step + 1) * STEP):
            equal += agree(value)
        alive &= equal >= least
    rows, columns = np.nonzero(alive)
    return left[rows], right[columns]


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two sets have in common; sets are sorted and distinct.

    Each member that several sets have is a column with a 1 for those sets, and
    the table times itself counts them.  Columns are made for one part of the
    hash range after the other and multiplied some at a time, which bounds the
    memory for long texts.
    """
    parts = 1 + sum(map(len, sets)) // (1 << 21)
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
    cut = [np.split(members, np.searchsorted(members, edges)) for members in sets]
    width = max(1, (1 << 23) // len(sets))
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for part in range(parts):
        owners = np.repeat(np.arange(len(sets)), [len(pieces[part]) for pieces in cut])
        members = np.concatenate([pieces[part] for pieces in cut])
        if not len(members):
            continue
        order = np.argsort(members, kind="stable")
        owners, members = owners[order], members[order]
        same = members[1:] == members[:-1]
        common = np.append(same, False) | np.append(False, same)
        column = np.cumsum(np.append(True, ~same)[common]) - 1
        owners = owners[common]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, (start, start + width))
            table = np.zeros((len(sets), column[high - 1] - start + 1), np.float32)
            table[owners[low:high], column[low:high] - start] = 1
            shared += table @ table.T
    return shared


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row it is connected to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if (root == before).all():
            return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``): each node's smallest node as ``root``.

    Every pass links all neighbours of a node to the smallest of them, until
    all nodes of a component are linked to its smallest node alone.
    """
    links = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (with_group_totals(both, ["a"], "b").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "first_member").alias("b")))
        large = stored(large.distinct(), "links")
        small = with_group_totals(large, ["a"], "b")
        links = stored(
            small.select("a", F.col("first_member").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("first_member").alias("b")))
            .filter("a != b").distinct(), "links")
    return links.select(F.col("a").alias("key"), F.col("b").alias("root"))


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller node that it is linked to, or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up + down > 1").isEmpty()


def near_copies(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 1e-4,
                block: int = 1024) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    Equal texts stand as one.  Texts that agree in a band of their MinHash
    signatures are compared value by value, and a pair is dropped as soon as
    its posterior probability of reaching the threshold falls below
    ``tolerance``.  The rest are verified on their whole n-gram sets.  Each
    pair is compared once, in the first band it agrees in.  Large groups are
    compared in blocks of ``block`` texts; tasks return each text's number of
    links and the groups they form, never the pairs.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id
    among the documents it is linked to, directly or through others) and
    ``links`` (how many different texts it is linked to directly).  Texts of
    fewer than ``shingle_words`` words are one n-gram; NULL texts are empty and
    equal each other; repeated rows are copies.  A text pair at exactly the
    threshold is missed with a chance of about 2 in 10,000.
    """
    texts = keyed_texts(docs)
    copies = copies_of_texts(texts)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signatures = [signature(shingle_set(text, shingle_words)) for text in batch["text"]]
            bands = [mixed(window_hashes(s.astype(np.uint64), ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64))
                     .view(np.int64) for s in signatures]
            yield pd.DataFrame({"key": batch["key"], "signature": [s.tobytes() for s in signatures], "bands": bands})

    signed = stored(
        texts.filter(r"text RLIKE '[^ \\t-\\r]'").select("key", "text")
        .mapInPandas(sign, "key long, signature binary, bands array<long>")
        .join(copies.filter("first = key").select("key"), "key", "left_semi").dropDuplicates(["key"]), "signatures")

    members = with_group_totals(signed.select("key", F.posexplode("bands").alias("band", "bucket")), ["bucket"], "key")
    members = members.filter("group_size > 1").withColumn("blocks", F.ceil(F.col("group_size") / block).cast("int"))
    members = members.withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "band", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_of(batches, "task"):
            if len(group["key"]) < 2:
                continue
            signatures = np.stack([np.frombuffer(s, np.uint32) for s in group["signature"]])
            left, right = likely_pairs(signatures, group["side"], int(group["band"][0]), threshold, tolerance)
            if len(left):
                root = roots(len(signatures), left, right)
                linked = np.unique(np.concatenate((left, right)))
                yield pd.DataFrame({name: group[name][linked] for name in ("key", "signature", "band", "side")} |
                                   {"task": group["task"][linked] ^ group["key"][root[linked]]})

    grouped = (paired.join(signed.select("key", "signature"), "key")
               .repartition("task").sortWithinPartitions("task"))
    likely = stored(grouped.mapInPandas(
        compare, "key long, signature binary, band int, side int, task long"), "likely-groups")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_of(batches, "task"):
            signatures = np.stack([np.frombuffer(s, np.uint32) for s in group["signature"]])
            left, right = likely_pairs(signatures, group["side"], int(group["band"][0]), threshold, tolerance)
            sets = [shingle_set(text, shingle_words) for text in group["text"]]
            shared = shared_sizes(sets)[left, right]
            sizes = np.array([len(s) for s in sets])
            true = shared >= threshold * (sizes[left] + sizes[right] - shared) - 1e-9
            left, right = left[true], right[true]
            links = np.bincount(np.concatenate((left, right)), minlength=len(sets))
            root = roots(len(sets), left, right)
            yield pd.DataFrame({"key": group["key"], "root": group["key"][root], "links": links})[links > 0]

    suspects = split_by_keys(texts, likely, "key")[0].select("key", "text").join(likely, "key").dropDuplicates(["key", "task"])
    verified = stored(suspects.repartition("task").sortWithinPartitions("task")
                      .mapInPandas(verify, "key long, root long, links long"), "verified-links")
    classes = components(verified.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = verified.groupBy("key").agg(F.sum("links").alias("links"))
    linked = stored(counts.join(classes, "key", "left").select(
        F.col("key").alias("first"), "links", F.coalesce("root", "key").alias("class")), "linked-texts")

    members = (texts.select("doc_id", "key").join(copies.select("key", "first"), "key"))
    ids = _by_first(members, linked)
    return with_group_totals(stored(ids, "class-members"), ["class"], "doc_id").select(
        "doc_id", F.col("first_member").alias("class_id"), "links")


def _by_first(members: DataFrame, linked: DataFrame, spread: int = 64) -> DataFrame:
    """Attach each text's class to all its copies; a text with very many copies is joined in parts."""
    part = F.pmod(F.xxhash64("doc_id", "key"), F.lit(spread)).cast("int")
    parts = linked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return members.withColumn("part", part).join(parts, ["first", "part"], "left").select(
        "doc_id", F.coalesce("class", "first").alias("class"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))
