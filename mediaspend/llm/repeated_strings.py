"""Byte-level deduplication by a collection Burrows-Wheeler transform with common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import groups_of, split_by_keys, stored, with_group_totals
from mediaspend.llm.repeated_passages import copies_of_texts, keyed_texts, shared_anchors
from mediaspend.llm.rolling import anchors, byte_values, covered, runs, window_hashes

_NONE = 0xFFFF  #: stands before a suffix that is a whole string
_CORE = 0x100  #: the first symbol beyond bytes


def sorted_suffixes(strings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, start and common prefix with the one before, of all suffixes in order.

    Strings are arrays of 16-bit symbols.

    Built column by column: each round puts one more symbol in front of the
    latest suffix of every string.  The symbols that stand before the sorted
    suffixes (the transform) tell where the longer suffixes belong, and the
    common prefixes between them how far those agree with their neighbours.
    """
    n = len(strings)
    lengths = np.array([len(s) for s in strings])
    table = np.full((n, max(1, lengths.max(initial=0)) + 1), _NONE, np.uint16)
    for row, string in zip(table, strings):
        row[:len(string)] = string[::-1]

    before, common = table[:, 0].copy(), np.zeros(n + 1, np.int16)
    place = np.arange(n)  # of each string's latest suffix
    active = np.flatnonzero(lengths > 0)
    for column in range(1, table.shape[1]):
        if not len(active):
            break
        order = np.argsort(before, kind="stable")
        active = active[np.lexsort((place[active], before[place[active]]))]
        old = place[active]
        latest = np.zeros(len(before), bool)
        latest[old] = True
        symbol, at = before[old], np.flatnonzero(latest[order])

        def agreed(low: np.ndarray, high: np.ndarray, same: np.ndarray) -> np.ndarray:
            """One more than the least common prefix after low up to high."""
            result = np.zeros(len(low), np.int16)
            same = np.flatnonzero(same)
            if len(same):
                # From the last range to the first, reduceat reads nothing between them.
                same = same[np.argsort(-high[same])]
                ranges = np.append(np.stack((low[same] + 1, high[same] + 1), axis=1).ravel(), 0)
                result[same] = 1 + np.minimum.reduceat(common, ranges)[:-1:2]
            return result

        previous, following = order[np.maximum(at - 1, 0)], order[np.minimum(at + 1, len(order) - 1)]
        with_previous = agreed(previous, old, (at > 0) & (before[previous] == symbol))
        with_following = agreed(old, following, (at + 1 < len(order)) & (before[following] == symbol))

        new = n + at
        kept = np.ones(len(before) + len(active), bool)
        kept[new] = False

        def merged(values: np.ndarray, added: np.ndarray) -> np.ndarray:
            result = np.empty(len(kept), values.dtype)
            result[kept], result[new] = values, added
            return result

        before = merged(before, table[active, column])
        common = np.append(merged(common[:-1], with_previous), np.int16(0))
        old_next = np.append(kept, True)[new + 1]
        common[new[old_next] + 1] = with_following[old_next]
        common[-1] = 0
        place[active] = new
        active = active[lengths[active] > column]

    # The transform leads from each suffix to the one that is longer by a symbol.
    longer = n + _ranks(np.argsort(before, kind="stable"))
    owner, start = np.empty(len(before), np.int64), np.empty(len(before), np.int64)
    strings_left, at = np.arange(n), np.arange(n)
    for size in range(table.shape[1]):
        owner[at], start[at] = strings_left, lengths[strings_left] - size
        more = lengths[strings_left] > size
        strings_left, at = strings_left[more], longer[at[more]]
    return owner, start, common[:-1]


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def repeated_starts(strings: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each string the starts of its windows that begin anywhere else as well."""
    owner, start, common = sorted_suffixes(strings)
    found = np.maximum(common, np.append(common[1:], 0)) >= window
    owner, start = owner[found], start[found]
    order = np.argsort(owner, kind="stable")
    return np.split(start[order], np.searchsorted(owner[order], np.arange(1, len(strings))))


def window_parts(data: bytes, repeated: np.ndarray, window: int, gram: int, parts: int = 3) -> list[tuple]:
    """The text's windows whose anchor is at a ``repeated`` place, as parts with a common core.

    Windows with the same anchor fall into ``parts`` by how far before it they
    begin.  All windows of a part hold the same long run of bytes, its core, so
    the part is kept as the core's hash and the few bytes around it.  Equal
    windows lie in parts with equal cores.  One row per different part: the
    core's hash, how many bytes are before the core, the bytes around it, the
    starts of the part's first window wherever the text has it, and how many
    windows the part has.
    """
    step = -(-(window - gram) // parts)
    values = byte_values(data)
    anchor, _ = anchors(values, window, gram)
    cores = window_hashes(values, window - step).view(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    wanted = np.isin(anchor[first], repeated)
    first, last, anchor = first[wanted], last[wanted], anchor[first[wanted]]
    found: dict[tuple[int, int, bytes], list[int]] = {}
    for part in range(parts):
        core = anchor - part * step
        low, high = np.maximum(first, core - step + (part < parts - 1)), np.minimum(last, core)
        some = low <= high
        low, high, core = low[some], high[some], core[some]
        for a, b, c, seed in zip(low.tolist(), high.tolist(), core.tolist(), cores[core].tolist()):
            around = data[a:c] + data[c + window - step:b + window]
            found.setdefault((seed, c - a, around), []).append(a)
    return [(*part, starts, len(part[2]) + 1 - step) for part, starts in found.items()]


def _with_core(around: np.ndarray, before: int, core: int) -> np.ndarray:
    """The symbols around a core with the core's own symbol in its place."""
    return np.concatenate((around[:before], np.array([core], around.dtype), around[before:]))


def remove_repeated_strings(docs: DataFrame, window: int = 200, gram: int = 50,
                            most_strings: int = 1000) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts elsewhere.

    Each window of bytes has an anchor, its run of ``gram`` bytes with the
    smallest hash, and equal windows have equal anchors.  Where an anchor
    occurs again, its windows are cut into parts that each have a core, a long
    run of bytes common to all windows of the part.  Parts that are wholly equal
    repeat throughout.  Different parts can share a window only if their cores
    are equal.  Those are sorted together, the core as a single symbol, by a
    Burrows-Wheeler transform of up to about ``most_strings`` parts built column
    by column, and the common prefixes of neighbours show which windows repeat.
    A core with more different parts than that has its windows counted by hash
    instead, so no task holds an unbounded group.

    Texts count as UTF-8.  Returns one row per document: ``doc_id``,
    ``n_bytes``, ``removed`` (maximal spans of bytes, ``start`` and ``end``) and
    ``kept`` (the other bytes).  NULL texts are empty; texts shorter than a
    window stay whole; documents that occur twice are copies of each other.
    """
    texts = keyed_texts(docs)
    copies = copies_of_texts(texts)
    places = stored(shared_anchors(texts, copies, byte_values, window, gram), "anchor-places")

    def cut_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "core", "before", "around", "starts", "windows"]
        for batch in batches:
            rows: list[tuple] = []
            for key, text, repeated in zip(batch["key"], batch["text"], batch["places"]):
                rows += ((key, *part) for part in window_parts(text.encode("utf-8", "replace"), repeated, window, gram))
                if len(rows) > 20000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    parts = stored(
        split_by_keys(texts, places, "key")[0].join(places, "key").select("key", "text", "places")
        .mapInPandas(cut_parts, "key long, core long, before int, around binary, starts array<int>, windows int")
        .withColumns({"start": F.col("starts")[0], "owner": F.struct("key", F.col("starts")[0].alias("start")),
                      "digest": F.xxhash64("core", "before", "around")}), "window-parts")
    alike = stored(
        with_group_totals(parts.select("digest", "core", "owner", "starts", "windows"), ["digest"], "owner")
        .withColumn("repeated", (F.col("group_size") > 1) | (F.size("starts") > 1)), "like-parts")
    different = (with_group_totals(alike.filter("owner = first_member").select("core", "owner", "repeated"),
                                   ["core"], "owner").filter("group_size > 1"))
    different = stored(different.select("owner.*", "repeated", (F.col("group_size") > most_strings).alias("many"))
                       .join(parts.select("key", "start", "core", "before", "around", "windows"), ["key", "start"]),
                       "different-parts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[dict[str, np.ndarray]] = []
        for group in [*groups_of(batches, "core"), None]:
            if waiting and (group is None or sum(len(g["key"]) for g in waiting) + len(group["key"]) > most_strings):
                strings = [_with_core(np.frombuffer(around, np.uint8).astype(np.uint16), before, _CORE + number)
                           for number, g in enumerate(waiting) for around, before in zip(g["around"], g["before"])]
                rows = {name: np.concatenate([g[name] for g in waiting]) for name in ("key", "start", "repeated", "windows")}
                size = len(strings[0]) + 1 - int(rows["windows"][0])
                found = repeated_starts(strings, size)
                result = pd.DataFrame({"key": rows["key"], "start": rows["start"], "offsets": found})
                yield result[[len(f) > 0 and not r for f, r in zip(found, rows["repeated"])]]
                waiting = []
            if group is not None and not group["repeated"].all():
                waiting.append(group)

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Offsets of windows that repeat within the batch, and one row per different window."""
        for batch in batches:
            for rows in (batch[at:at + 1000] for at in range(0, len(batch), 1000)):
                hashes = [window_hashes(_with_core(byte_values(around), before, core), len(around) + 2 - windows)
                          for around, before, core, windows in zip(
                              rows["around"], rows["before"], rows["core"].to_numpy().view(np.uint64), rows["windows"])]
                row = np.repeat(np.arange(len(rows)), rows["windows"])
                offset = np.concatenate([np.arange(n) for n in rows["windows"]])
                different, at, place, times = np.unique(
                    np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
                again = times[place] > 1
                ends = np.cumsum(rows["windows"].to_numpy())
                found = [o[a] for o, a in zip(np.split(offset, ends[:-1]), np.split(again, ends[:-1]))]
                settled = pd.DataFrame({"key": rows["key"], "start": rows["start"], "offsets": found, "hash": None})
                yield settled[[len(f) > 0 for f in found]]
                yield pd.DataFrame({"key": rows["key"].to_numpy()[row[at]], "start": rows["start"].to_numpy()[row[at]],
                                    "offsets": list(offset[at][:, None]), "hash": different.view(np.int64)})

    sorted_ones = (different.filter("NOT many").repartition("core").sortWithinPartitions("core")
                   .mapInPandas(compare, "key long, start int, offsets array<int>"))
    windows = stored(different.filter("many").mapInPandas(
        hash_windows, "key long, start int, offsets array<int>, hash long"), "windows")
    counted = (with_group_totals(windows.filter("hash IS NOT NULL"), ["hash"], "key").filter("group_size > 1")
               .unionByName(windows.filter("hash IS NULL"), allowMissingColumns=True)
               .select("key", "start", "offsets"))
    whole = alike.filter("repeated").select(
        "owner.key", F.explode("starts").alias("start"), F.sequence(F.lit(0), F.col("windows") - 1).alias("offsets"))
    starts = (
        whole.unionByName(sorted_ones).unionByName(counted)
        .select("key", F.transform("offsets", lambda offset: offset + F.col("start")).alias("starts"))
        .groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )
    spans = stored(
        copies.filter("copied").select("key", "copied").join(starts, "key", "full")
        .select("key", F.coalesce("copied", F.lit(False)).alias("copied"), "starts"), "repeated-strings")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, copied, found in zip(batch["text"], batch["copied"], batch["starts"]):
                data = text.encode("utf-8", "replace")
                gone = (np.full(len(data), len(data) >= window) if copied else
                        covered(np.array([] if found is None else np.unique(found), np.int64), window, len(data)))
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in runs(gone)])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "removed": removed, "kept": kept})

    near, far = split_by_keys(texts, spans, "key")
    rows = near.join(spans, "key", "left").unionByName(far, allowMissingColumns=True).select(
        "doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "starts")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {id_type}, n_bytes long, "
                                 "removed array<struct<start: long, end: long>>, kept binary")
