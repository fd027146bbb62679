"""Raw delivery CSV exports, one row per text line, parsed by header name.

Export files come in several layouts; a file's first line is its header and
tells the layout.  The separator is ``;`` when the header contains one, else
``,``; ``;`` files also write a decimal comma in Cost.  A field that begins
with a double quote runs to the next lone quote (``""`` inside is one
quote); any other quote is literal.  Columns are found by header name,
never by position, so layouts with other column orders or extra columns
read the same way.

Each line is joined to its file's header (one row per file) and split with
JVM regular expressions, so parsing stays inside whole-stage code
generation.  A line that cannot become a delivery row gets the first reason
that applies: ``empty``, ``header``, ``field_count`` (other field count or a
quote left open), ``bad_date`` or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaspend.functions.text import INTEGER

# Header names of the columns a delivery row is built from.
REPORT_DATE, PRODUCT, COST, IMPRESSIONS, ACCOUNT = "ReportDate", "Product", "Cost", "Impressions", "Account"
MISSING = "NA"
REJECT_REASONS = ("empty", "header", "field_count", "bad_date", "bad_number")

# Most file headers broadcast to every task; more files are joined by name.
BROADCAST_FILES = 100_000

PARSED_COLUMNS = ["file_name", "line_no", "advertiser_id", "report_date", "product", "cost", "impressions"]


def _field(sep: str) -> str:
    """One field: quoted with doubled quotes inside, or unquoted without ``sep``.

    Repetitions are possessive: they never backtrack, so a field or line of
    any length is matched without recursion.
    """
    return rf'"[^"]*+(?:""[^"]*+)*+"|[^"{sep}][^{sep}]*+|'


def _line_pattern(sep: str) -> str:
    f = _field(sep)
    return rf"\A(?:{f})(?:{sep}(?:{f}))*+\z"


def _split_pattern(sep: str) -> str:
    return rf"{sep}({_field(sep)})"


def _by_separator(is_semicolon: Column, fn) -> Column:
    return F.when(is_semicolon, fn(";")).otherwise(fn(","))


def well_formed(line: Column, is_semicolon: Column) -> Column:
    """The line is a sequence of fields, every quoted field closed."""
    return _by_separator(is_semicolon, lambda s: line.rlike(_line_pattern(s)))


def split_fields(line: Column, is_semicolon: Column) -> Column:
    """Array of raw fields, quotes still in place, of a well-formed line."""
    return _by_separator(
        is_semicolon,
        lambda s: F.regexp_extract_all(F.concat(F.lit(s), line), F.lit(_split_pattern(s)), 1))


def unquote(field: Column) -> Column:
    """Remove the outer quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"\z', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text, separator and unquoted header names."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"))
    semi = F.col("header").contains(";")
    names = F.transform(split_fields(F.col("header"), semi), unquote)
    return header.select("file_name", "header",
                         F.when(semi, ";").otherwise(",").alias("separator"),
                         names.alias("names"))


def _value(name: str) -> Column:
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _date(text: Column) -> Column:
    dashed = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    slashed = text.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z")
    return (F.when(dashed, F.try_to_date(text, "yyyy-MM-dd"))
            .when(slashed, F.try_to_date(text, "yyyy/MM/dd")))


def _number(text: Column, pattern: str, dtype: str) -> Column:
    """The text's number, or NULL where it does not match or fit."""
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def _read(text: str, value: str) -> Column:
    """The text gave a number, or is a valid NULL: NA or no such column."""
    return F.col(value).isNotNull() | F.col(text).isNull() | (F.col(text) == MISSING)


def parse_lines(lines: DataFrame, files: int | None = None) -> DataFrame:
    """Every line after the header, with its parsed values and reject reason.

    Columns: file_name, line_no, line, reason (NULL when parsed) and the
    delivery columns of PARSED_COLUMNS.  Lines of a file without a header
    line are rejected for their field count.  The headers, one row per file,
    are broadcast up to BROADCAST_FILES, so lines are not shuffled; they are
    counted, which reads the lines, unless the number of ``files`` is given.
    A line is split and its values are read once, whatever is filtered later.
    """
    headers = file_headers(lines)
    if files is None:
        files = headers.limit(BROADCAST_FILES + 1).count()
    if files <= BROADCAST_FILES:
        headers = F.broadcast(headers)
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    semi = F.col("separator") == ";"
    line = F.col("line")
    fields = F.when(well_formed(line, semi), F.transform(split_fields(line, semi), unquote))
    # Fields, texts, values and reason are columns of their own: as one nested
    # expression they are computed many times and are too large to be compiled.
    texts = body.withColumn("fields", fields).select(
        "file_name", "line_no", "line", "header", semi.alias("semi"),
        (F.col("fields").isNotNull() & F.col("names").isNotNull()
         & (F.size("fields") == F.size("names"))).alias("fits"), _value(REPORT_DATE).alias("date_text"),
        _value(PRODUCT).alias("product"), _value(COST).alias("cost_text"),
        _value(IMPRESSIONS).alias("impressions_text"), _value(ACCOUNT).alias("account_text"))
    cost_text = F.when(F.col("semi"), F.translate("cost_text", ",.", ".,")).otherwise(F.col("cost_text"))
    values = texts.withColumns({
        "report_date": _date(F.col("date_text")),
        "cost": _number(cost_text, r"\A[+-]?[0-9]+(\.[0-9]+)?\z", "decimal(18,2)"),
        "impressions": _number(F.col("impressions_text"), INTEGER, "bigint"),
        "advertiser_id": _number(F.col("account_text"), INTEGER, "bigint")})
    numbers_ok = (_read("cost_text", "cost") & _read("impressions_text", "impressions")
                  & _read("account_text", "advertiser_id"))
    reason = (F.when(line == "", "empty")
              .when(line == F.col("header"), "header")
              .when(~F.coalesce("fits", F.lit(False)), "field_count")
              .when(F.col("report_date").isNull(), "bad_date")
              .when(~numbers_ok, "bad_number"))
    # A filter on plain columns would move below them and compute them anew.
    found = ["reason", "advertiser_id", "report_date", "product", "cost", "impressions"]
    return values.withColumn("reason", reason).select(
        "file_name", "line_no", "line", F.stack(F.lit(1), *map(F.col, found)).alias(*found))


def parsed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_layouts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: header, separator, line count and parsed/rejected counts."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    outcome = parsed.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
    headers = file_headers(lines).select("file_name", "header", "separator")
    out = counts.join(headers, "file_name", "left").join(outcome, "file_name", "left")
    return out.na.fill(0, subset=["parsed", "rejected"]).select(
        "file_name", "header", "separator", "lines", "parsed", "rejected")


def count_export_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> int:
    """Number of export files under ``folder``, counted up to BROADCAST_FILES + 1; none is opened."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path").limit(BROADCAST_FILES + 1).count()


def read_export_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every export file under ``folder``: file_name, line_no (1-based), line.

    Files are read with the splittable text source, so a large export is
    spread over many tasks like any other input.  A line's number is its
    position inside its split plus the lines of the file's earlier splits:
    one count per split (a row per split, not per line) gives those offsets,
    which are broadcast and joined back to the lines by (file, split), so the
    lines themselves are never shuffled.  ``\n``, ``\r\n`` and ``\r`` end a line,
    a final line break adds no empty line, and an empty file has no lines.
    Compressed files (``.gz``) are decompressed on read as one split each.
    """
    raw = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .text(folder)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_lines"),
                                                    F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_split", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    line_no = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return (raw.join(F.broadcast(offsets), ["file_name", "_split"])
               .select("file_name", line_no.cast("int").alias("line_no"), "line"))
