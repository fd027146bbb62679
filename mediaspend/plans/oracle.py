"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``sql/<job>.sql`` file states what one job returns over the feed
tables, registered as views under their table names.  The SQL is written
independently of the Spark plans (row-level windows, cross-joined spines)
and serves as a second formulation to test the jobs against.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "mediaspend.plans.sql"

# Jobs kept up to date incrementally or by a stream end with the same rows as
# the batch job they maintain, so they share its SQL.
SAME_RESULT = {
    "campaign_weekly_spend_incremental": "campaign_weekly_spend",
    "search_video_table_incremental": "search_video_table",
    "trend_stream_weekly_index": "weekly_trend_index",
    "export_lines_stream_ingest": "ingest_delivery_exports",
}


def oracle_queries() -> dict[str, str]:
    """Job name → SQL text, for every job that has reference SQL."""
    folder = resources.files(SQL_PACKAGE)
    sql = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    sql.update({job: sql[batch] for job, batch in SAME_RESULT.items()})
    return sql
