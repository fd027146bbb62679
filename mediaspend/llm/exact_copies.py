"""Exact duplicates by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import squeezed, stored, text_or_empty, with_group_totals


def _slot(slots: int) -> Column:
    return F.pmod(F.xxhash64("length", "prefix"), F.lit(slots)).cast("int")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = 64, slots: int = 1 << 18, with_digest: bool = False) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    Texts are first grouped by length and by the hash of their first
    ``prefix_chars`` characters.  Only texts that share both with another one
    are hashed whole, and only hashes are shuffled, never texts.  The pairs of
    length and prefix that repeat reach the scan as at most ``slots`` numbers,
    so what is broadcast does not grow with the corpus; two pairs that share a
    number cost a needless hash, nothing else.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id of
    its group), ``group_size`` and ``kept``; ``with_digest`` hashes every text
    whole and adds ``text_sha256``, the digest of the normalised text.  A NULL
    text is an empty one, and empty texts equal each other.  Of rows that repeat
    a document, id included, exactly one is kept.  An empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        squeezed(text_or_empty(text_col)).alias("text"))
    outline = (F.length("text").alias("length"),
               F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"))
    repeated = (
        texts.select(*outline).groupBy("length", "prefix").count().filter("count > 1")
        .select(_slot(slots).alias("slot")).distinct().withColumn("shared", F.lit(True))
    )
    digest = F.sha2("text", 256)
    hashed = (
        texts.select("doc_id", "text", *outline).withColumn("slot", _slot(slots))
        .join(F.broadcast(repeated), "slot", "left")
        .select("doc_id", "shared", (digest if with_digest else F.when(F.col("shared"), digest)).alias("hash"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    hashed = stored(hashed.withColumn("member", F.struct("doc_id", "row")), "text-hashes")
    groups = with_group_totals(hashed.filter("shared"), ["hash"], "member")
    alone = (hashed.filter("shared IS NULL")
             .withColumns({"group_size": F.lit(1).cast("long"), "first_member": F.col("member")}))
    return groups.unionByName(alone).select(
        "doc_id", F.col("first_member.doc_id").alias("keep_id"), "group_size",
        (F.col("member") == F.col("first_member")).alias("kept"),
        *([F.col("hash").alias("text_sha256")] if with_digest else []))
