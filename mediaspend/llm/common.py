"""What several corpus operators share: text rules, stored tables, group totals."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.session import fresh_dir

#: The characters that separate words.
WHITE = r"\x20\x09-\x0D"
#: White-space runs that are not already one plain space.
_LOOSE_RUN = rf"\x20[{WHITE}]+|[\x09-\x0D][{WHITE}]*"


def text_or_empty(column: str | Column) -> Column:
    """The text, with NULL read as an empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def squeezed(text: Column) -> Column:
    """The text with every run of white space turned into one space."""
    return F.regexp_replace(text, _LOOSE_RUN, " ")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Cuts the lineage: later steps that read the rows more than once neither
    repeat the work nor depend on executors that may be lost.
    """
    path = f"{fresh_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_group_totals(rows: DataFrame, keys: list[str], member: str, spread: int = 64) -> DataFrame:
    """Add ``group_size`` and ``first_member`` (smallest ``member``) of each row's group.

    A group that holds a large share of all rows is dealt to ``spread`` parts,
    which are totalled apart and joined apart, so it never meets in one task.
    Keys must not be NULL.  Rows alone in their group take no part in the join
    beyond their own key.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(member), F.lit(spread)).cast("int"))
    parts = dealt.groupBy(*keys, "_part").agg(F.count("*").alias("n"), F.min(member).alias("low"))
    totals = (
        parts.groupBy(*keys)
        .agg(F.sum("n").alias("group_size"), F.min("low").alias("first_member"),
             F.collect_list("_part").alias("_parts"))
        .filter("group_size > 1")
        .select(*keys, "group_size", "first_member", F.explode("_parts").alias("_part"))
    )
    return (
        dealt.join(totals, [*keys, "_part"], "left")
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .withColumn("first_member", F.coalesce("first_member", member))
        .drop("_part")
    )


def in_sequence(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """Add each row's ``position`` (from 0) in ``order``, within its group if one is named.

    The rows are sorted across the cluster and stored; where a task's share of a
    group begins follows from one count per task and group.  So one group may
    hold most rows, or repeat one row, and never meets in one task.  NULLs come
    first, and NULL is a group like any other.
    """
    keys = [*([group] if group else []), *order]
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    ordered = stored(
        tied.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").drop("_tie")
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "in-sequence")
    by = F.col(group) if group else F.lit(0)
    shares = ordered.groupBy(by.alias("_group"), F.col("_part").alias("_share")).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (
        ordered.join(shares, (F.col("_part") == F.col("_share")) & by.eqNullSafe(F.col("_group")))
        .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before"))
        .select(*rows.columns, "position")
    )


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str, slots: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may occur in ``keys``, and those whose key does not, told apart within the scan.

    What is broadcast is one bit for each of ``slots`` hash values, 64 of them
    in a number, so it stays below a few megabytes however many keys there are.
    Every row with a key of ``keys`` is in the first part; a few others are too,
    and the caller's exact join removes them.
    """
    def slot(table: DataFrame) -> DataFrame:
        at = F.pmod(F.xxhash64(key), F.lit(slots))
        return table.withColumns({"_word": F.floor(at / 64).cast("int"), "_bit": (at % 64).cast("int")})

    taken = slot(keys.select(key)).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))).alias("_taken"))
    rows, taken = slot(rows).alias("row"), F.broadcast(taken.alias("key"))
    match = (F.col("row._word") == F.col("key._word")) & (F.call_function("getbit", "key._taken", "row._bit") == 1)
    return (rows.join(taken, match, "left_semi").drop("_word", "_bit"),
            rows.join(taken, match, "left_anti").drop("_word", "_bit"))


def possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may occur in ``keys``; an exact join must follow."""
    return split_by_keys(rows, keys, key)[0]


def joined_digests(pieces: DataFrame, keys: list[str], order: str, piece: str, separator: str, name: str) -> DataFrame:
    """SHA-256, as ``name``, of each group's pieces of text joined in order.

    A digest is worked out from first to last byte, so one task reads a group's
    pieces, one after the other and never all at once.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, sha = None, None
        for batch in batches:
            done = []
            for *key, text in batch[[*keys, piece]].itertuples(index=False):
                if key != group:
                    if sha is not None:
                        done.append((*group, sha.hexdigest()))
                    group, sha = key, hashlib.sha256()
                else:
                    sha.update(separator.encode())
                sha.update(text.encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=[*keys, name])
        if sha is not None:
            yield pd.DataFrame([(*group, sha.hexdigest())], columns=[*keys, name])

    types = ", ".join(f"{key} {pieces.schema[key].dataType.simpleString()}" for key in keys)
    return pieces.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(digest, f"{types}, {name} string")


def groups_of(batches: Iterator[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with an equal key, across batches sorted by it."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        columns = {name: batch[name].to_numpy() for name in batch}
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip((0, *ends[:-1]), ends):
            yield {name: column[start:end] for name, column in columns.items()}
        rest = batch[ends[-1] if len(ends) else 0:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield {name: rest[name].to_numpy() for name in rest}
