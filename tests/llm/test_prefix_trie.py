"""The prefix trie against one built turn by turn, on conversations made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mediaspend.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string, a string"


def brute_force(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids if i is not None})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, own in turns.items():
        path = tuple(turn[2:] for turn in sorted(own))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    kids = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not kids[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), kids[path], leaves[path],
                   saved[path], digest(path)) for path, convs in members.items())


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "d", "a") for row in rows], TURNS).repartition(3)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(tuple(-1 if value is None else value for value in row)
                  for row in trie.prefix_trie(turns, listed).collect())


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["yes", "nö", ""])))
    rows += [(70, None, None, None), (70, 1, "user", "x"), (70, 1, "user", "x"), (None, 0, "user", "lost"), (-3, 5, "user", "yes")]
    rows += rows[:4]
    ids = [*range(60), 70, 80, 81, None]
    assert found(spark, rows, ids) == brute_force(rows, ids)


def test_one_long_conversation_and_many_equal_ones(spark, monkeypatch):
    monkeypatch.setattr(trie, "RUN", 16)
    rows = [(0, turn, "user", f"turn {turn}") for turn in range(150)]
    rows += [(conv_id, turn, "user", f"turn {turn}") for conv_id in range(1, 80) for turn in range(2)]
    assert found(spark, rows) == brute_force(rows)


def test_empty_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [], [5, 4]) == brute_force([], [5, 4])


def test_subtree_totals_of_a_chain_and_a_star(spark):
    """Two trees: a chain of 40 nodes, and a root with 30 leaves."""
    nodes = [(n, 1, n - 1 if n else None, 1 if n else None, 1) for n in range(40)]
    nodes += [(n, 2, 0 if n else None, 2 if n else None, n) for n in range(31)]
    tree = spark.createDataFrame(nodes, "a long, b long, up_a long, up_b long, n long")
    totals = {(r["a"], r["b"]): r["n"] for r in trie.subtree_totals(tree, ["n"]).select(*trie.NODE, F.col("n")).collect()}
    assert totals == {**{(n, 1): 40 - n for n in range(40)}, **{(n, 2): n or sum(range(31)) for n in range(31)}}
