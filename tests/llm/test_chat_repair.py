"""Conversation repair against a search over all edits, on broken chats made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from mediaspend.llm.chat_repair import WHITE_CHARS, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, chunk string, state string"
#: The role that may follow each last role, and what makes a conversation whole.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns):
    """Faults, cost, audit and repaired turns, by best-first search over (turns read, last role)."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.rstrip(WHITE_CHARS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, "\n".join(out)
        new = NEXT[last]
        heapq.heappush(queue, (cost + 2, audit + "I", at, new[0], (*out, f"{new}:")))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                more = cost + (fault == "truncated")
                heapq.heappush(queue, (more + 2, audit + "R", at + 1, new[0], (*out, f"{new}:{text}")))
                if role[:1] == new[0] or (role[:1], last) == ("s", ""):
                    heapq.heappush(queue, (more, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))


def brute_force(rows, ids):
    chats = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    result = []
    for conv_id, own in chats.items():
        own.sort()
        numbers = {turn[1] for turn in own if turn[0]}
        faults, cost, audit, text = cheapest([turn[2:] for turn in own])
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        result.append((conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                       *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
                       hashlib.sha256(text.encode()).hexdigest()))
    return sorted(result)


@pytest.mark.parametrize("chunk_turns", [1, 4, 1024])
def test_repair_equals_brute_force(spark, chunk_turns):
    rng = random.Random(chunk_turns)
    rows = []
    for conv_id in range(50):
        for turn in range(rng.randrange(1, 24)):
            role = rng.choice(["user", "assistant", "assistant" if turn % 2 else "user", "system", "tool", None, ""])
            rows.append((conv_id, rng.choice([turn, turn, None, turn + 2]), role,
                         rng.choice(["Yes.", "No", " \n", None, f"Line {turn}!\t", f"line {turn}", f"é{turn}?"])))
    ids = [*range(50), 90]
    turns = spark.createDataFrame([(*row, "c", "s") for row in [*rows, (None, 1, "user", "lost")]], TURNS).repartition(3)
    listed = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")
    assert sorted(map(tuple, repair_conversations(turns, listed, chunk_turns).collect())) == brute_force(rows, ids)


def test_empty_tables(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair_conversations(turns).count() == 0
    assert [tuple(row) for row in repair_conversations(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()] \
        == brute_force([], [7])
