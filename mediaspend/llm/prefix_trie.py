"""Prefix trie of conversations, with subtree totals by parallel tree contraction.

Conversations that begin with the same turns share a path from the root.  A
node is known by two 64-bit hashes of the turns that lead to it.  Each turn is
hashed with its position and the hashes are combined by exclusive or, so the
node above follows from the node and its last turn, without a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.llm.common import in_sequence, joined_digests, stored, text_or_empty, with_group_totals

NODE, PARENT, CHILD = ["a", "b"], ["up_a", "up_b"], ["child_a", "child_b"]
#: Turns of one conversation that are hashed in one run.
RUN = 1024


def _on(left: list[str], right: list[str]) -> Column:
    return (F.col(left[0]) == F.col(right[0])) & (F.col(left[1]) == F.col(right[1]))


def _renamed(rows: DataFrame, names: list[str], new: list[str], *others: str | Column) -> DataFrame:
    return rows.select(*[F.col(name).alias(other) for name, other in zip(names, new)], *others)


# ------------------------------------------------------- tree contraction --

def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node of a forest.

    ``nodes`` has one row per node: its key (``a``, ``b``), that of its parent
    (``up_a``, ``up_b``; NULL for a root) and integer values.  Each round rakes
    all leaves into their parents and takes nodes with one child out of their
    chains: those whose random number is smaller than their neighbours', about a
    third, so no two neighbours go at once.  A chain of n nodes is gone after
    about log n rounds, a bushy tree sooner.  A leaf's sum is final when it is
    raked.  A node taken out of a chain is remembered with the child below it
    and what it has more than that child; following these links, twice as far
    each time, recovers the rest.
    """
    kids = nodes.where("up_a IS NOT NULL").groupBy(*PARENT).agg(
        F.count("*").alias("kids"), *[F.bit_xor(n).alias(c) for n, c in zip(NODE, CHILD)])
    carried = [f"carried_{v}" for v in values]
    columns = [*NODE, *PARENT, *values, *carried, "kids", *CHILD]
    state = stored(
        nodes.join(_renamed(kids, PARENT, ["k_a", "k_b"], "kids", *CHILD), _on(NODE, ["k_a", "k_b"]), "left")
        .withColumns({c: F.lit(0).cast("long") for c in carried})
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("kids", *CHILD)})
        .select(*columns, *_removed_columns(values)), "trie-round")
    rounds = [state]
    while not state.where("kids > 0").isEmpty():
        state = stored(_contracted(state, values, len(rounds)), "trie-round")
        rounds.append(state)

    every = rounds[0]
    for state in rounds[1:]:
        every = every.unionByName(state)
    final = every.where("kids = 0").select(*NODE, *values)
    links = every.where("removed_a IS NOT NULL").select(
        F.col("removed_a").alias("from_a"), F.col("removed_b").alias("from_b"), *NODE,
        *[F.col(f"more_{v}").alias(v) for v in values])
    links = stored(links, "trie-links")
    for _ in range((len(rounds) - 1).bit_length()):
        onward = links.select(*[F.col(c).alias(f"on_{c}") for c in links.columns])
        links = stored(links.join(onward, _on(NODE, ["on_from_a", "on_from_b"]), "left").select(
            "from_a", "from_b", *[F.coalesce(f"on_{n}", n).alias(n) for n in NODE],
            *[(F.col(v) + F.coalesce(f"on_{v}", F.lit(0))).alias(v) for v in values]), "trie-links")
    below = final.select(*[F.col(c).alias(f"end_{c}") for c in final.columns])
    recovered = links.join(below, _on(NODE, ["end_a", "end_b"])).select(
        F.col("from_a").alias("a"), F.col("from_b").alias("b"), *[(F.col(v) + F.col(f"end_{v}")).alias(v) for v in values])
    return final.unionByName(recovered)


def _removed_columns(values: list[str]) -> list[Column]:
    return [F.lit(None).cast("long").alias(c) for c in ("removed_a", "removed_b", *[f"more_{v}" for v in values])]


def _contracted(state: DataFrame, values: list[str], number: int) -> DataFrame:
    """One round: rake the leaves, then take nodes out of chains."""
    raked = state.where("kids = 0 AND up_a IS NOT NULL").groupBy(*PARENT).agg(
        F.count("*").alias("gone"), *[F.bit_xor(n).alias(f"gone_{n}") for n in NODE],
        *[F.sum(F.col(v) + F.col(f"carried_{v}")).alias(f"gained_{v}") for v in values])
    zero = F.lit(0).cast("long")
    kept = (
        state.where("kids > 0").join(
            raked.withColumnsRenamed(dict(zip(PARENT, ["r_a", "r_b"]))), _on(NODE, ["r_a", "r_b"]), "left")
        .withColumns({"kids": F.col("kids") - F.coalesce("gone", zero),
                      **{c: F.col(c).bitwiseXOR(F.coalesce(f"gone_{n}", zero)) for n, c in zip(NODE, CHILD)},
                      **{v: F.col(v) + F.coalesce(f"gained_{v}", zero) for v in values}})
        .select(*state.columns)
    )
    turn = lambda node: F.xxhash64(*node, F.lit(number))
    out = F.coalesce((F.col("kids") == 1) & (turn(NODE) < turn(PARENT)) & (turn(NODE) < turn(CHILD)), F.lit(False))
    out = out & F.col("up_a").isNotNull()
    taken = kept.where(out)

    # What the neighbours of a node taken out learn: the child its new parent, the parent its new child.
    nothing = F.lit(None).cast("long")
    to_child = _renamed(taken, CHILD, ["to_a", "to_b"], *[F.col(n).alias(f"was_{n}") for n in NODE],
                        *[F.col(p).alias(f"new_{p}") for p in PARENT],
                        *[F.col(v).alias(f"own_{v}") for v in values],
                        *[F.col(f"carried_{v}").alias(f"passed_{v}") for v in values],
                        *[zero.alias(f"swap_{n}") for n in NODE])
    to_parent = _renamed(taken, PARENT, ["to_a", "to_b"], *[nothing.alias(f"was_{n}") for n in NODE],
                         *[nothing.alias(f"new_{p}") for p in PARENT],
                         *[nothing.alias(f"own_{v}") for v in values], *[nothing.alias(f"passed_{v}") for v in values],
                         *[F.col(n).bitwiseXOR(F.col(c)).alias(f"swap_{n}") for n, c in zip(NODE, CHILD)])
    news = to_child.unionByName(to_parent).groupBy("to_a", "to_b").agg(
        *[F.max(c).alias(c) for c in to_child.columns[2:-2]], *[F.bit_xor(f"swap_{n}").alias(f"swap_{n}") for n in NODE])
    moved = F.col("was_a").isNotNull()
    return kept.where(~out).join(news, _on(NODE, ["to_a", "to_b"]), "left").select(
        *NODE, *[F.when(moved, F.col(f"new_{p}")).otherwise(F.col(p)).alias(p) for p in PARENT], *values,
        *[(F.col(f"carried_{v}") + F.when(moved, F.col(f"own_{v}") + F.col(f"passed_{v}")).otherwise(zero))
          .alias(f"carried_{v}") for v in values],
        "kids", *[F.col(c).bitwiseXOR(F.coalesce(f"swap_{n}", zero)).alias(c) for n, c in zip(NODE, CHILD)],
        F.col("was_a").alias("removed_a"), F.col("was_b").alias("removed_b"),
        *[F.when(moved, F.col(f"own_{v}") + F.col(f"carried_{v}")).alias(f"more_{v}") for v in values])


# ------------------------------------------------------------------- trie --

def paths(turns: DataFrame) -> DataFrame:
    """Every turn as the node it leads to: ``conv_id``, ``depth``, the keys of the node and its parent.

    Hashes are combined over runs of turns first and then over the runs, so a
    conversation of any length is spread over tasks.
    """
    ordered = in_sequence(turns, ["turn", "role", "text"], "conv_id")
    hashed = ordered.select(
        "conv_id", "position", F.octet_length("text").cast("long").alias("bytes"),
        F.floor(F.col("position") / RUN).alias("run"),
        *[F.xxhash64(F.lit(seed), "position", "role", "text").alias(f"turn_{n}") for seed, n in enumerate(NODE)])
    within = Window.partitionBy("conv_id", "run").orderBy("position")
    runs = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    whole = hashed.groupBy("conv_id", "run").agg(*[F.bit_xor(f"turn_{n}").alias(f"all_{n}") for n in NODE]).select(
        "conv_id", "run", *[F.coalesce(F.bit_xor(f"all_{n}").over(runs), F.lit(0)).alias(f"before_{n}") for n in NODE])
    return hashed.join(whole, ["conv_id", "run"]).select(
        "conv_id", (F.col("position") + 1).alias("depth"), "bytes", *[f"turn_{n}" for n in NODE],
        *[F.bit_xor(f"turn_{n}").over(within).bitwiseXOR(F.col(f"before_{n}")).alias(n) for n in NODE]
    ).select("conv_id", "depth", "bytes", *NODE,
             *[F.col(n).bitwiseXOR(F.col(f"turn_{n}")).alias(p) for n, p in zip(NODE, PARENT)])


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, that belong to each node.

    Ids are joined to pieces of text where they are sorted, so few rows of a
    large group are left to be read in order.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[NODE].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else []
            ids = batch["conv_id"].to_numpy()
            rows = [(*keys[i], ids[i], ",".join(map(str, ids[i:j]))) for i, j in zip(starts, [*starts[1:], len(ids)])]
            yield pd.DataFrame(rows, columns=[*NODE, "first", "ids"])

    sorted_ids = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = sorted_ids.mapInPandas(join, "a long, b long, first long, ids string")
    return joined_digests(pieces, NODE, "first", "ids", ",", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row per distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn``, NULLs first, and equal ones by role and text.  NULL roles and
    texts are empty.  ``conversations`` may list more ids, those without turns:
    they end at the root.  Rows with a NULL id belong to no conversation and are
    left out; a repeated row is a turn of its own.  Without any conversation the
    result is empty.

    Returns per node ``conv_id`` (the smallest of the conversations that begin
    with its turns), ``depth``, ``parent_conv_id`` (that of the node above),
    ``n_convs``, ``n_children``, ``n_leaves`` (ends of branches below it, or
    itself), ``saved_tokens`` (bytes of text that need not be processed again in
    its subtree, if each node is processed once) and ``ends_sha256`` (digest of
    the conversations that end at it).
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"))
    steps = stored(paths(turns), "conversation-paths")
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        more = conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
        lengths = lengths.unionByName(more).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    lengths = stored(lengths, "conversation-lengths")

    top = F.lit(0).cast("long")
    nodes = steps.groupBy(*NODE, *PARENT, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[top.alias(n) for n in NODE], *[F.lit(None).cast("long").alias(p) for p in PARENT], top.alias("depth"),
        "conv_id", "n_convs", top.alias("bytes"))
    nodes = stored(nodes.unionByName(root), "trie-nodes")

    # A node and its children form a family; its smallest conversation is the node's own.
    family = with_group_totals(
        nodes.select(F.col("a").alias("of_a"), F.col("b").alias("of_b"), *NODE, "conv_id", F.lit(True).alias("head"))
        .unionByName(nodes.where("up_a IS NOT NULL").select(
            F.col("up_a").alias("of_a"), F.col("up_b").alias("of_b"), *NODE, "conv_id", F.lit(False).alias("head"))),
        ["of_a", "of_b"], "conv_id")
    relations = stored(family.groupBy(*NODE).agg(
        F.max(F.when(~F.col("head"), F.col("first_member"))).alias("parent_conv_id"),
        F.max(F.when(F.col("head"), F.col("group_size") - 1)).alias("n_children")), "trie-relations")
    nodes = nodes.join(relations, NODE)

    totals = subtree_totals(nodes.select(
        *NODE, *PARENT, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = steps.join(lengths, ["conv_id", "depth"]).select(*NODE, "conv_id").unionByName(
        lengths.where("depth = 0").select(*[top.alias(n) for n in NODE], "conv_id"))
    return nodes.join(totals, NODE).join(digests_of_ids(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
