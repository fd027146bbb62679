"""Raw export lines against a direct line-by-line parser of the same rules.

The export files below are made up for the test, with broken lines on purpose.
"""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from mediaspend.sources.export_lines import file_layouts, parse_lines, parsed_rows

FILES = {
    "a.csv": ["ReportDate,Product,Cost,Impressions",
              "2020-01-05,PAID_SEARCH_TEXT,1.50,10",
              '2020/01/06,"VIDEO ""NEW"", TEST",2.00,NA',
              "", "ReportDate,Product,Cost,Impressions",
              "2020-02-30,X,1.00,1", "2020-01-07,X,abc,1", "2020-01-07,X,1,2,3",
              '2020-01-07,"OPEN,1,2', "2020-01-08,NA,NA,NA", "2020-01-08,X,1.5,-4",
              "2020-1-8,X,1,1", "2020-01-09,X,1,1.0", '2020-01-09,"A"B,1,1'],
    "b.csv": ["Account,ReportDate,Impressions,Cost,Product,Clicks",
              '41,2021-03-01,5,0.25,"SEARCH",1', 'NA,2021-03-02,5,0.25,"SEARCH",1',
              'x1,2021-03-02,5,0.25,"SEARCH",1', '42,2021-03-03,,0.25,"SEARCH",1',
              '43,2021-03-04,5,0.25,"",0'],
    "c.csv": ["ReportDate;Product;Cost;Impressions",
              '2019-12-10;VIDEO "NEW", TEST;7,26;86', "2019-12-11;X;7.26;86",
              "2019-12-12;X;-1,5;3", "2019-12-13;X;NA;NA", "2019-12-13;X"],
}


def split(line, sep):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != sep:
                return None
        else:
            j = line.find(sep, i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def parse_date(t):
    if t is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def parse_number(t, kind, comma=False):
    """(ok, value)"""
    if t is None or t == "NA":
        return True, None
    pattern = r"[+-]?\d+" if kind == "int" else (r"[+-]?\d+(,\d+)?" if comma else r"[+-]?\d+(\.\d+)?")
    if not re.fullmatch(pattern, t):
        return False, None
    if kind == "int":
        return True, int(t)
    try:
        return True, Decimal(t.replace(",", ".")).quantize(Decimal("0.01"))
    except InvalidOperation:
        return False, None


def expected():
    out = {}
    for name, lines in FILES.items():
        header = lines[0]
        sep = ";" if ";" in header else ","
        names = split(header, sep)
        for no, line in enumerate(lines[1:], start=2):
            fields = split(line, sep)
            if line == "":
                out[(name, no)] = ("empty",)
                continue
            if line == header:
                out[(name, no)] = ("header",)
                continue
            if fields is None or len(fields) != len(names):
                out[(name, no)] = ("field_count",)
                continue
            get = dict(zip(names, fields)).get
            day = parse_date(get("ReportDate"))
            if day is None:
                out[(name, no)] = ("bad_date",)
                continue
            ok_c, cost = parse_number(get("Cost"), "dec", comma=sep == ";")
            ok_i, imps = parse_number(get("Impressions"), "int")
            ok_a, acc = parse_number(get("Account"), "int")
            if not (ok_c and ok_i and ok_a):
                out[(name, no)] = ("bad_number",)
                continue
            out[(name, no)] = (None, acc, day, get("Product"), cost, imps)
    return out


def _lines(spark):
    return spark.createDataFrame(
        [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, start=1)],
        "file_name string, line_no int, line string")


def test_parse_matches_direct_parser(spark):
    got = {}
    for r in parse_lines(_lines(spark)).collect():
        key = (r["file_name"], r["line_no"])
        got[key] = ((r["reason"],) if r["reason"] else
                    (None, r["advertiser_id"], r["report_date"], r["product"], r["cost"], r["impressions"]))
    assert got == expected()


def test_layouts_add_up(spark):
    lines = _lines(spark)
    rows = {r["file_name"]: r for r in file_layouts(lines, parse_lines(lines)).collect()}
    assert rows["c.csv"]["separator"] == ";" and rows["a.csv"]["separator"] == ","
    for name, lines_ in FILES.items():
        r = rows[name]
        assert r["lines"] == len(lines_) == 1 + r["parsed"] + r["rejected"]


def test_very_long_lines_and_files_without_header(spark):
    long = "x" * 1_000_000
    rows = [("a.csv", 1, "ReportDate,Product,Cost,Impressions"), ("a.csv", 2, f'2020-01-05,"{long}",1.50,10'),
            ("a.csv", 3, f'2020-01-05,"{long}'), ("a.csv", 4, "," * 500_000), ("b.csv", 2, "2020-01-05,X,1,1")]
    got = {(r["file_name"], r["line_no"]): (r["reason"], r["product"]) for r in parse_lines(
        spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()}
    assert got[("a.csv", 2)] == (None, long)
    assert [got[key][0] for key in (("a.csv", 3), ("a.csv", 4), ("b.csv", 2))] == ["field_count"] * 3


def test_a_filter_does_not_split_lines_again(spark):
    lines = spark.createDataFrame([("f", 1, "Account,ReportDate"), ("f", 2, "1,2020-01-01")],
                                  "file_name string, line_no int, line string")
    plan = parsed_rows(parse_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 4  # header and lines, each by both separators
