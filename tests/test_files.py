"""CSV outputs, row numbering and the workbook reader."""

import io
import os
import zipfile
from mediaspend.sources.workbooks import parse_range, read_range, read_workbook_folder


def _workbook(cells_by_sheet, shared=None):
    """A minimal workbook; cells are (ref, kind, text)."""
    names = list(cells_by_sheet)
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                             for i in range(len(names))) + "</Relationships>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
                f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, n in enumerate(names):
            cells = "".join(
                f'<c r="{ref}" t="inlineStr"><is><t>{t}</t></is></c>' if kind == "i" else
                f'<c r="{ref}" t="s"><v>{t}</v></c>' if kind == "s" else f'<c r="{ref}"><v>{t}</v></c>'
                for ref, kind, t in cells_by_sheet[n])
            z.writestr(f"xl/worksheets/s{i + 1}.xml",
                       f'<worksheet xmlns="{main}"><sheetData><row>{cells}</row></sheetData></worksheet>')
    return buf.getvalue()


SHEET = [("A1", "i", "title"), ("I3", "i", "week"), ("J3", "i", "Spend"), ("K3", "i", "Day"),
         ("I4", "i", "052020"), ("J4", "n", "12.5"), ("K4", "n", "43831"),
         ("I5", "s", "0"), ("J5", "n", "3"), ("L5", "i", "outside"),
         ("I73", "i", "after"), ("J73", "n", "1")]


def test_parse_range():
    assert parse_range("I3:K72") == (9, 3, 11, 72)
    assert parse_range("A1:AA") == (1, 1, 27, None)


def test_read_range_from_named_sheet():
    import datetime as dt
    content = _workbook({"Other": [("I4", "i", "x")], "Plan": SHEET}, shared=["012021"])
    rows = read_range(content, "Plan", "I3:K72", ["text", "numeric", "date"])
    assert rows == [(4, "052020", 12.5, dt.date(2020, 1, 1)), (5, "012021", 3.0, None)]
    assert read_range(content, "Missing", "I3:K72", ["text", "numeric", "date"]) == []


def test_workbook_folder(spark, scratch):
    for i in range(3):
        with open(os.path.join(scratch, f"plan_{i}.xlsx"), "wb") as f:
            f.write(_workbook({"Plan": SHEET}, shared=["0"]))
    df = read_workbook_folder(spark, scratch, "Plan", "I3:K72", ["text", "numeric", "date"],
                              names=["week", "spend", "day"])
    assert df.count() == 6
    assert {r["week"] for r in df.collect()} == {"052020", "0"}
