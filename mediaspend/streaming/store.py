"""A stored table kept as numbered snapshots with a commit log.

Incrementally maintained tables must survive a stop at any point: a run can
die after writing data but before recording its progress.  Each update
therefore writes to a fresh folder and only then appends a one-row commit
record (version, snapshot path, progress).  Readers and restarts use the
highest committed version; a snapshot without a commit is never read, so a
rerun of the same batch cannot count rows twice.

A table with week keys can be kept by year: an update then writes the years it
touches, and the commit record names the folder that each other year is in
since it last changed.

Everything is written with Spark to the shared folder, so the store works
on any file system the cluster uses.
"""

from __future__ import annotations

import functools
import json
import operator
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version bigint, snapshot string, progress string"


@dataclass
class Commit:
    version: int
    snapshot: str
    progress: dict


class StoredTable:
    """Snapshots under ``root/snapshots`` and commit records under ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = os.path.join(root, "_commits")
        self._latest: Commit | None = None

    def _commit_log(self) -> DataFrame | None:
        """The commit records, or None while the table has never been committed."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def latest(self) -> Commit | None:
        """The highest committed version, or None for a new table.

        Read from the commit log once, then kept current by :meth:`commit`;
        one writer per store is assumed.
        """
        if self._latest is not None:
            return self._latest
        log = self._commit_log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        self._latest = Commit(r["version"], r["snapshot"], json.loads(r["progress"]))
        return self._latest

    def read(self) -> DataFrame | None:
        commit = self.latest()
        return None if commit is None else self.spark.read.parquet(commit.snapshot)

    def read_years(self, name: str, years: Sequence[int] | None = None) -> DataFrame | None:
        """The rows of a table kept by year, of all years or the given ones; None if there are none."""
        commit = self.latest()
        folders = {} if commit is None else commit.progress["years"].get(name, {})
        wanted = [folders[year] for year in folders if years is None or int(year) in years]
        return self.spark.read.parquet(*wanted) if wanted else None

    def commit_years(self, tables: dict[str, DataFrame], years: Sequence[int], progress: dict,
                     extra: dict[str, DataFrame] | None = None) -> Commit:
        """Write the given years of tables with a ``year_week``, plus side tables, then record them.

        ``tables`` hold all rows of those years; other years stay where they are.
        The rows are gathered by year first, as every task would else write a
        file for each year.
        """
        last = self.latest()
        version, snapshot = self._next_snapshot(last)
        kept = {} if last is None else last.progress["years"]
        folders = {}
        for name, df in tables.items():
            rows = (df.withColumn("stored_year", F.floor(F.col("year_week") / 100).cast("int"))
                    .where(F.col("stored_year").isin(*years)).hint("rebalance", F.col("stored_year")))
            rows.write.partitionBy("stored_year").parquet(f"{snapshot}/{name}")
            written = self.spark.read.schema(rows.schema).parquet(f"{snapshot}/{name}").select("stored_year").distinct().collect()
            folders[name] = {year: folder for year, folder in kept.get(name, {}).items() if int(year) not in years} | {
                str(row[0]): f"{snapshot}/{name}/stored_year={row[0]}" for row in written}
        return self._record(version, snapshot, progress | {"years": folders}, extra)

    def _next_snapshot(self, last: Commit | None) -> tuple[int, str]:
        version = 1 if last is None else last.version + 1
        return version, os.path.join(self.root, "snapshots", f"v{version:06d}-{uuid.uuid4().hex[:8]}")

    def commit(self, df: DataFrame, progress: dict, extra: dict[str, DataFrame] | None = None) -> Commit:
        """Write ``df`` as the next snapshot (plus side tables), then record it."""
        version, snapshot = self._next_snapshot(self.latest())
        df.write.parquet(snapshot)
        return self._record(version, snapshot, progress, extra)

    def _record(self, version: int, snapshot: str, progress: dict, extra: dict[str, DataFrame] | None) -> Commit:
        for name, side in (extra or {}).items():
            side.write.mode("overwrite").parquet(os.path.join(snapshot + "-" + name))
        record = self.spark.createDataFrame(
            [(version, snapshot, json.dumps(progress, default=str))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits)
        self._latest = Commit(version, snapshot, progress)
        return self._latest


# Most batch keys broadcast to every task when merging into a stored table
# (a few columns per key, so well under 100 MB); larger batches are joined
# by key with a shuffle instead.
BROADCAST_KEY_ROWS = 500_000


def add_totals(old: DataFrame | None, added: DataFrame, keys: Sequence[str],
               broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Stored totals with a batch of new totals added, key by key.

    ``added`` holds one row per key.  Stored rows whose key the batch does
    not touch are kept as they are, by an anti-join against the batch's
    keys; only the touched keys are summed with the new rows.  The batch's
    keys are counted first and, when there are at most ``broadcast_rows``,
    broadcast, so the stored table is read but never shuffled; a larger
    batch is joined by key.  Callers persist ``added`` so that the count and
    the merge share one computation.  Keys match with NULL equal to NULL;
    measures keep the types of ``added``.
    """
    if old is None:
        return added
    keys = list(keys)
    types = dict(added.dtypes)
    measures = [c for c in added.columns if c not in keys]
    touched = added.select(*[F.col(k).alias(f"_touched_{k}") for k in keys])
    if added.count() <= broadcast_rows:
        touched = F.broadcast(touched)
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_touched_{k}")) for k in keys])
    typed = [F.col(m).cast(types[m]).alias(m) for m in measures]
    kept = old.join(touched, same, "left_anti").select(*keys, *typed)
    changed = (old.join(touched, same, "left_semi").select(*keys, *measures).unionByName(added)
               .groupBy(*keys).agg(*[F.sum(m).cast(types[m]).alias(m) for m in measures]))
    return kept.unionByName(changed)
