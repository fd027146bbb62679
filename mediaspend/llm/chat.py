"""Chat formatting: conversations as windows of whole turns under a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.llm.common import text_or_empty

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """The text without control strings: each ``<|`` gets a backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a byte-level tokenizer makes of the text, rather more than fewer.

    Latin words count once for every four letters begun, digits singly and
    signs in pairs.  Other scripts count by their bytes, the most they can be
    cut into, since many of them have no spaces and few tokens of their own.
    """
    latin = F.regexp_count(text, F.lit(r"\p{IsLatin}{1,4}|[0-9]|[!-/:-@\[-`{-~]{1,2}"))
    return latin + F.octet_length(F.regexp_replace(text, r"[\x00-\x7F\p{IsLatin}]+", ""))


def _numbered(turns: DataFrame, block_turns: int) -> DataFrame:
    """Add each turn's position and the tokens before it.

    Long conversations are numbered in blocks of ``block_turns`` turn numbers,
    then shifted by the blocks before, so that no task sorts a whole one.
    """
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / block_turns))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", F.desc("role"), "text")
    local = turns.withColumns({
        "place": F.row_number().over(within),
        "upto": F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)),
    })
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
        .select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"))
    )
    return local.join(shifts, ["conv_id", "block"]).select(
        "conv_id", "role", "text", "tokens",
        (F.col("n_before") + F.col("place") - 1).alias("position"),
        (F.col("sum_before") + F.col("upto") - F.col("tokens")).alias("before"))


def format_chat(conversations: DataFrame, budget: int = 2048, history_turns: int = 2,
                history_tokens: int = 256, system_tokens: int = 256, block_turns: int = 256) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) for training.

    Running sums of the turns' tokens cut each conversation into spans of
    whole turns, one window each.  Every later window repeats the system turn
    that opens the conversation and up to ``history_turns`` turns before its
    own, if they begin within ``history_tokens`` tokens of it.  The loss mask
    covers the text of assistant turns where they stand first, never where
    they are repeated, so each is learned once.  A window stays within
    ``budget`` tokens unless a single turn is too long for a half of what the
    repeated turns leave (or a system turn exceeds ``system_tokens``): turns
    are never cut or dropped.

    Turns read ``<|im_start|>role\\ntext<|im_end|>\\n``; control strings inside
    a role or text are escaped and :func:`unescaped` restores them.

    Returns one row per window: ``conv_id``, ``window``, ``formatted``,
    ``repeated_turns`` (how many leading turns are repeated) and ``loss`` (an
    array of ``start``, ``length``: characters, from 0).  NULL roles and texts
    are empty; turns are ordered by number, NULL first, and ties by role
    (user before assistant), then text.  Repeated rows are turns of their own.
    Conversations with a NULL id form one conversation.
    """
    text = escaped(text_or_empty("text"))
    turns = conversations.select(
        F.struct(F.col("conv_id").alias("id")).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        escaped(text_or_empty("role")).alias("role"), text.alias("text"),
        (estimated_tokens(text) + 5).cast("long").alias("tokens"))
    span = max(1, (budget - history_tokens - system_tokens) // 2)
    turns = _numbered(turns, block_turns).withColumn(
        "window", F.floor((F.col("before") + F.col("tokens") - 1) / span))
    own = turns.withColumn("rank", F.lit(2))

    opens = (F.col("position") > 0) & (F.floor((F.col("before") - 1) / span) != F.col("window"))
    openings = turns.filter(opens).select(
        "conv_id", F.col("position").alias("opening"), "window", F.col("before").alias("opened_at"))
    history = (
        turns.filter("NOT (position = 0 AND role = 'system')").drop("window")
        .withColumn("opening", F.explode(F.sequence(F.col("position") + 1, F.col("position") + history_turns)))
        .join(openings, ["conv_id", "opening"])
        .filter(F.col("opened_at") - F.col("before") <= history_tokens)
        .withColumn("rank", F.lit(1)).select(*own.columns)
    )
    system = (
        openings.select("conv_id", "window")
        .join(turns.filter("position = 0 AND role = 'system'").drop("window"), "conv_id")
        .withColumn("rank", F.lit(0)).select(*own.columns)
    )

    turn_text = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(f"{END}\n"))
    order = Window.partitionBy("conv_id", "window").orderBy("rank", "position")
    laid = own.unionByName(history if history_turns > 0 else history.limit(0)).unionByName(system).select(
        "conv_id", "window", "rank", "position", turn_text.alias("turn_text"),
        F.when((F.col("role") == "assistant") & (F.col("rank") == 2), F.length("text")).alias("target"),
        (F.length("role") + len(START) + 1).alias("lead"))
    laid = laid.withColumn("end", F.sum(F.length("turn_text")).over(order))
    start = F.col("end") - F.length("turn_text") + F.col("lead")
    laid = laid.select(
        "conv_id", "window", (F.col("rank") < 2).cast("int").alias("repeated"),
        F.struct("rank", "position", "turn_text",
                 F.when(F.col("target").isNotNull(),
                        F.struct(start.alias("start"), F.col("target").cast("long").alias("length"))).alias("loss"))
        .alias("item"))
    windows = laid.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("item")).alias("items"), F.sum("repeated").alias("repeated_turns"))
    return windows.select(
        F.col("conv_id.id").alias("conv_id"), "window",
        F.array_join(F.col("items.turn_text"), "").alias("formatted"), "repeated_turns",
        F.filter(F.col("items.loss"), lambda loss: loss.isNotNull()).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Parse formatted windows into digests of the conversations they hold.

    Returns per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of
    role, newline, text, newline for each turn that is not a repetition),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``.
    """
    turns = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda _, i: i > F.col("repeated_turns"))
    plain = F.transform(turns, lambda turn: unescaped(F.substring_index(turn, f"{END}\n", 1)))
    learned = F.transform("loss", lambda part: unescaped(
        F.substring(F.col("formatted"), (part["start"] + 1).cast("int"), part["length"].cast("int"))))
    parsed = windows.select(
        F.struct("conv_id").alias("conversation"), "window", F.size(turns).alias("n"),
        F.length("formatted").alias("chars"), F.array_join(F.transform(plain, lambda t: F.concat(t, F.lit("\n"))), "")
        .alias("turns"), F.array_join(learned, "").alias("learned"))
    whole = parsed.groupBy("conversation").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("parts"))
    all_learned = F.array_join(F.col("parts.learned"), "")
    return whole.select(
        "conversation.conv_id", "n_turns", F.sha2(F.array_join(F.col("parts.turns"), ""), 256).alias("turns_sha256"),
        F.length(all_learned).cast("long").alias("loss_chars"), F.sha2(all_learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
