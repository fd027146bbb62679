"""Folders of downloads: each file read by its own header, on files made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mediaspend.sources import folders
from mediaspend.sources.folders import read_delivery_folder, read_trend_folder


def write(folder, path, text):
    target = folder / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text(text)


def test_delivery_files_of_different_layouts(spark, tmp_path):
    write(tmp_path, "export_file=a+b%3A1.csv/part.csv",
          'Account,ReportDate,Product,Cost,Impressions\n7,2020-01-02, "x" ,NA,3\n7,2020-01-02,"a,""b""",1.50,NA\n')
    write(tmp_path, "export_file=second/part.csv",
          "Impressions,Note,Product,ReportDate,Account,Cost\n5,ok,SÖK ,2020-01-03,8,-2\nbroken\n")
    rows, rejected = read_delivery_folder(spark, str(tmp_path))
    day = dt.date(2020, 1, 2)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (7, day, ' "x" ', None, 3, "a+b:1.csv"),
        (7, day, 'a,"b"', Decimal("1.50"), None, "a+b:1.csv"),
        (8, dt.date(2020, 1, 3), "SÖK ", Decimal("-2.00"), 5, "second"),
    ], key=str)
    assert [(r.export_file, r.line, r.reason) for r in rejected.collect()] == [("second", "broken", "field_count")]


def test_opening_a_delivery_folder_reads_no_lines(spark, tmp_path, monkeypatch):
    write(tmp_path, "export_file=a/part.csv", "Account,ReportDate,Product,Cost,Impressions\n")
    unread = spark.range(1).select(F.lit("a").alias("file_name"), F.lit("").alias("line"),
                                   F.raise_error(F.lit("lines were read")).cast("int").alias("line_no"))
    monkeypatch.setattr(folders, "read_export_files", lambda *_: unread)
    rows, _ = read_delivery_folder(spark, str(tmp_path))
    assert "export_file" in rows.columns


@pytest.mark.parametrize("term", ["brand", "a: (b)", 'comma, "quote"; semicolon', "Ünïcode "])
def test_term_and_country_come_from_the_index_column(spark, tmp_path, term):
    quoted = term.replace('"', '""')
    write(tmp_path, "advertiser_id=12/x.csv", f'Week,"{quoted}: (SE)"\n2020-01-05,<1\n2020-01-12,\n2020-01-12,40\n')
    rows = sorted(map(tuple, read_trend_folder(spark, str(tmp_path)).collect()), key=str)
    first, second = dt.date(2020, 1, 5), dt.date(2020, 1, 12)
    assert rows == sorted([(12, first, term, "SE", "<1"), (12, second, term, "SE", None),
                           (12, second, term, "SE", "40")], key=str)
