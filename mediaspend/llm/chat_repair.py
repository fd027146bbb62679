"""Repair of conversation structure by a parallel Viterbi search.

A sound conversation is empty, or has at most one system turn and then pairs of
a user and an assistant turn.  The cheapest edits that make a conversation
sound follow from a cost vector per turn: the least cost of everything from
there on, for each state the repaired conversation can be in.

Long conversations are cut into chunks that are searched at the same time, each
from a guessed vector behind it.  Costs from there on soon differ from the true
ones by a constant only, whatever the guess, and constants change no decision.
Chunks for which that does not hold yet are searched again from what their
neighbour found, until none is left.  The edits are then traced forwards in the
same way, from guessed states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.llm.common import in_sequence, joined_digests, stored, text_or_empty, with_group_totals

#: States of a repaired conversation: empty, or by the role of its last turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is added, whichever may follow.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: Least cost in each state when no turn is left: turns must be inserted until a pair is complete.
AT_END = (0, 4, 2, 0)
REROLE, DELETE, INSERT = 2, 3, 2
#: What a turn can be: the initial of its role (x for others), and whether it is sound, truncated or to be deleted.
ROLES, SYMBOLS = "suax", "abcdefghijkl"
SOUND, TRUNCATED, DOOMED = range(3)
WHITE_CHARS = " \t\n\x0b\f\r"


@lru_cache
def choices(symbol: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of a turn in a state, except insertion: letter, cost and the state after it."""
    role, fault = divmod(SYMBOLS.index(symbol), 3)
    edits = [("D", DELETE, state)]
    if fault != DOOMED:
        kept = {0: SYSTEM if state == EMPTY else None, 1: USER if FOLLOWING[state] == USER else None,
                2: ASSISTANT if FOLLOWING[state] == ASSISTANT else None}.get(role)
        if kept is not None:
            edits.append(("K", fault, kept))
        edits.append(("R", REROLE + fault, FOLLOWING[state]))
    return tuple(edits)


@lru_cache(maxsize=100_000)
def costs_before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost in each state before a turn, from those behind it."""
    least = [min(cost + after[then] for _, cost, then in choices(symbol, state)) for state in range(4)]
    for _ in range(2):
        least = [min(cost, INSERT + least[FOLLOWING[state]]) for state, cost in enumerate(least)]
    return tuple(least)


def levelled(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The vector less its smallest cost; vectors that differ by a constant become equal."""
    return tuple(cost - min(costs) for cost in costs)


def trace(symbols: str, behind: tuple[int, ...], state: int, last: bool) -> tuple[str, int, int]:
    """The least edits in ASCII order among the cheapest, their cost, and the state they end in."""
    costs = [behind]
    for symbol in reversed(symbols):
        costs.append(costs_before(symbol, levelled(costs[-1])))
    costs.reverse()
    edits, total = [], 0
    for i, symbol in enumerate(symbols):
        after = levelled(costs[i + 1])
        while True:
            options = [*choices(symbol, state), ("I", INSERT, None)]
            letter, cost, then = min(
                option for option in options
                if option[1] + (costs[i][FOLLOWING[state]] if option[0] == "I" else after[option[2]]) == costs[i][state])
            edits.append(letter)
            total += cost
            state = FOLLOWING[state] if letter == "I" else then
            if letter != "I":
                break
    while last and AT_END[state]:
        edits.append("I")
        total, state = total + INSERT, FOLLOWING[state]
    return "".join(edits), total, state


def repaired_turns(edits: str, state: int, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter == "K":
            state = (SYSTEM, USER, ASSISTANT)[ROLES.index(role[:1])]
        else:
            state = FOLLOWING[state]
            role = "user" if state == USER else "assistant"
        yield role, text


def illegal_neighbours(symbols: str) -> int:
    """How many neighbours have roles that cannot follow each other."""
    roles = [ROLES[SYMBOLS.index(symbol) // 3] for symbol in symbols]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _settled(chunks: DataFrame, solve: Callable, guess: str, found: str, towards: int) -> DataFrame:
    """Solve every chunk from its guess, and again while its neighbour found something else."""
    solved = stored(chunks.mapInPandas(solve, chunks.schema), "searched-chunks")
    along = Window.partitionBy("conv_id").orderBy("chunk")
    wrong = F.coalesce(F.col("_true") != F.col(guess), F.lit(False))
    while True:
        compared = solved.withColumn("_true", F.lag(found, towards).over(along))
        if compared.where(wrong).isEmpty():
            return solved
        again = compared.where(wrong).withColumn(guess, F.col("_true")).drop("_true")
        solved = stored(compared.where(~wrong).drop("_true").unionByName(again.mapInPandas(solve, again.schema)),
                        "searched-chunks")


def marked_turns(ordered: DataFrame, chunk_turns: int) -> DataFrame:
    """Each turn's first fault and its symbol for the search."""
    end = F.rtrim(F.col("text"), F.lit(WHITE_CHARS))
    seen = with_group_totals(ordered.select(
        "conv_id", "position", "turn", F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("open"),
        F.xxhash64("role", "text").alias("_one"), F.xxhash64("text", "role").alias("_two")),
        ["conv_id", "_one", "_two"], "position")
    fault = (F.when(F.col("blank"), "blank").when(F.col("first_member") < F.col("position"), "duplicate")
             .when(F.col("open"), "truncated"))
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    state = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(DOOMED)
    return seen.withColumn("fault", fault).select(
        "conv_id", F.floor(F.col("position") / chunk_turns).alias("chunk"), "position", "turn", "fault",
        F.substring(F.lit(SYMBOLS), role * 3 + state + 1, F.lit(1)).alias("symbol"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                         chunk_turns: int = 1024) -> DataFrame:
    """The cheapest repair of every conversation, and what was wrong with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn``, NULLs first, and equal ones by role and text.  NULL roles and
    texts are empty.  ``conversations`` may list more ids, those without turns.
    Rows with a NULL id belong to no conversation and are left out.

    A turn's first fault counts: ``blank`` text, ``duplicate`` of an earlier
    turn, or ``truncated``, without an end mark.  Keeping a turn costs nothing,
    giving it the role of user or assistant 2, deleting it 3, inserting an empty
    one 2, and a truncated turn that stays 1.  Blank and repeated turns must go.

    Returns per conversation ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles cannot
    follow each other), ``cost``, ``audit`` (a letter per edit: K, R, D or I; of
    equally cheap ones the first in ASCII order) and ``repaired_sha256``
    (digest of the repaired turns as ``role:text`` lines).
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    ordered = stored(in_sequence(turns, ["turn", "role", "text"], "conv_id"), "ordered-turns")
    along = Window.partitionBy("conv_id").orderBy("chunk")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    in_order = F.array_sort(F.collect_list(F.struct("position", "symbol")))
    chunks = stored(
        marked_turns(ordered, chunk_turns).groupBy("conv_id", "chunk").agg(
            F.array_join(in_order["symbol"], "").alias("symbols"), count("blank"), count("duplicate"), count("truncated"),
            F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"))
        .withColumns({
            "last": F.lead("chunk").over(along).isNull(),
            "before": F.coalesce(F.substring(F.lag("symbols").over(along), -1, 1), F.lit("")),
            "numbers": F.col("numbers") - F.coalesce(F.lag("high").over(along) == F.col("low"), F.lit(False)).cast("int")}),
        "conversation-chunks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for symbols, behind in zip(batch["symbols"], batch["behind"]):
                costs = tuple(behind)
                for symbol in reversed(symbols):
                    costs = levelled(costs_before(symbol, costs))
                found.append(list(costs))
            yield batch.assign(ahead=found)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [trace(symbols, tuple(behind), state, last) for symbols, behind, state, last in
                    zip(batch["symbols"], batch["behind"], batch["state"], batch["last"])]
            found = pd.DataFrame(rows, index=batch.index, columns=["edits", "cost", "end_state"])
            yield batch.assign(**found, illegal=[illegal_neighbours(a + b) for a, b in zip(batch["before"], batch["symbols"])])

    guess = F.lit(list(AT_END)).cast("array<int>")
    searched = _settled(chunks.select("conv_id", "chunk", "symbols", "before", "last", guess.alias("behind"), guess.alias("ahead")),
                        search, "behind", "ahead", -1)
    traced = _settled(searched.select(
        "conv_id", "chunk", "symbols", "before", "last", "behind", F.when(F.col("chunk") == 0, EMPTY).otherwise(ASSISTANT).alias("state"),
        F.lit("").alias("edits"), F.lit(0).cast("long").alias("cost"), F.lit(0).alias("end_state"), F.lit(0).alias("illegal")),
        follow, "state", "end_state", 1).select("conv_id", "chunk", "state", "edits", "cost", "illegal")

    text_in_order = F.array_sort(F.collect_list(F.struct("chunk", "edits")))
    found = chunks.join(traced, ["conv_id", "chunk"]).groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(text_in_order["edits"], "").alias("audit"))
    digests = joined_digests(_repaired_lines(ordered, traced, chunk_turns), ["conv_id"], "place", "lines", "\n",
                             "repaired_sha256")
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").where(
        "conv_id IS NOT NULL").unionByName(turns.select("conv_id"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return everyone.distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def _repaired_lines(ordered: DataFrame, traced: DataFrame, chunk_turns: int) -> DataFrame:
    """The repaired turns as pieces of text, in order of ``place``.

    A chunk's edits come first in its rows, then its turns.
    """
    chunk = F.floor(F.col("position") / chunk_turns).alias("chunk")
    rows = ordered.select("conv_id", chunk, "position", "role", "text", F.lit(0).alias("state")).unionByName(
        traced.select("conv_id", "chunk", F.lit(-1).cast("long").alias("position"), F.lit("").alias("role"),
                      F.col("edits").alias("text"), "state"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Edits are applied as the turns arrive; a chunk may reach over several batches."""
        edits, state = "", EMPTY
        for batch in batches:
            pieces = []
            for conv_id, _, position, role, text, start in batch.itertuples(index=False):
                if position < 0:
                    edits, state = text, start
                    continue
                taken = len(edits) - len(edits.lstrip("I")) + 1
                if len(edits.rstrip("I")) == taken:
                    taken = len(edits)
                lines = list(repaired_turns(edits[:taken], state, iter([(role, text)])))
                edits = edits[taken:]
                if lines:
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[lines[-1][0][:1]]
                    pieces.append((conv_id, position, "\n".join(f"{role}:{text}" for role, text in lines)))
            yield pd.DataFrame(pieces, columns=["conv_id", "place", "lines"])

    id_type = ordered.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", "position").mapInPandas(
        apply, f"conv_id {id_type}, place long, lines string")
