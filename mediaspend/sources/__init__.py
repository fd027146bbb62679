"""Readers and writers: feed tables, CSV exports, interest downloads, workbooks."""
