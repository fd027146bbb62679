"""Reference SQL statements (DuckDB dialect), one file per job."""
