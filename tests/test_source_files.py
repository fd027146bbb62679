"""Export files and interest downloads read from a folder.

The files are made up for the test.
"""

import datetime as dt
import gzip
import os
from decimal import Decimal

from mediaspend.operators.allocate import trend_interest
from mediaspend.sources.export_lines import parse_lines, parsed_rows, read_export_files
from mediaspend.sources.trend_files import read_trend_csv

EXPORTS = {
    "direct.csv": "ReportDate,Product,Cost,Impressions\n2020-01-05,SEARCH,1.50,10\n"
                  "2020-01-06,\"VIDEO \"\"NEW\"\", TEST\",NA,3\n",
    "partner.csv": "Account,ReportDate,Impressions,Cost,Product,Clicks\r\n"
                   "7,2020/01/07,5,0.25,\"DISPLAY\",0\r\n",
    "legacy.csv": "ReportDate;Product;Cost;Impressions\n2019-12-10;VIDEO;7,26;86",
}


def test_export_files_are_read_by_header(spark, scratch):
    for name, text in EXPORTS.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    lines = read_export_files(spark, scratch)
    assert lines.count() == 7
    rows = {(os.path.basename(r["file_name"]), r["line_no"]): r
            for r in parsed_rows(parse_lines(lines)).collect()}
    assert rows[("direct.csv", 3)]["product"] == 'VIDEO "NEW", TEST'
    assert rows[("direct.csv", 3)]["cost"] is None
    assert rows[("partner.csv", 2)]["advertiser_id"] == 7
    assert rows[("partner.csv", 2)]["report_date"] == dt.date(2020, 1, 7)
    assert rows[("legacy.csv", 2)]["cost"] == Decimal("7.26")
    assert len(rows) == 4


def test_large_export_split_over_tasks_keeps_line_numbers(spark, scratch):
    body = "".join(f"2020-01-{1 + i % 28:02d},SEARCH,{i}.25,{i}\r\n" for i in range(20000))
    texts = {"big.csv": "ReportDate,Product,Cost,Impressions\r\n" + body,
             "gaps.csv": "ReportDate;Product;Cost;Impressions\n\n2019-12-10;VIDEO;7,26;86\n\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    expected = sorted((name, i + 1, line) for name, text in texts.items()
                      for i, line in enumerate(text.splitlines()))
    # Small splits put the big file's lines into many tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        lines = read_export_files(spark, scratch)
        assert lines.rdd.getNumPartitions() > 4
        got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_compressed_exports_are_read_whole(spark, scratch):
    text = "ReportDate,Product,Cost,Impressions\n" + "".join(
        f"2020-02-{1 + i % 28:02d},SEARCH,{i}.00,{i}\n" for i in range(500))
    with gzip.open(os.path.join(scratch, "zipped.csv.gz"), "wt", newline="") as f:
        f.write(text)
    lines = read_export_files(spark, scratch, pattern="*.csv.gz")
    got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    assert got == [(i + 1, line) for i, line in enumerate(text.splitlines())]
    assert parsed_rows(parse_lines(lines)).count() == 500


def test_trend_download(spark, scratch):
    path = os.path.join(scratch, "trend.csv")
    with open(path, "w") as f:
        f.write("Week,brand: (Sweden)\n2019-01-06,25\n2019-01-13,<1\n2019-01-20, 40\n")
    df = trend_interest(read_trend_csv(spark, path, advertiser_id=1))
    got = sorted((r["week_start"], r["year_week"], r["interest_value"]) for r in df.collect())
    assert got == [(dt.date(2019, 1, 6), 201902, 25.0), (dt.date(2019, 1, 13), 201903, None),
                   (dt.date(2019, 1, 20), 201904, 40.0)]
