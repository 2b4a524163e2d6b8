"""Agency report exports: a free-text preamble followed by an embedded CSV table.

A report is one row holding its lines (``ARRAY<STRING>``). Layout detection,
label extraction, year-column choice and the parse checks are array expressions
evaluated inside that row, so the whole parse is a narrow, shuffle-free plan that
serves every header layout at once; counts leave it as long cells (one row per
file, year and month).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import MONTH_NAMES, parse_integer

# One CSV field: a double-quoted field (with "" escapes) or an unquoted run without commas.
# The quoted part never gives back what it took, so long fields need no deep recursion.
CSV_FIELD = r'(?:^|,)("(?:[^"]++|"")*+"|[^,"]*)'

GEO_LABEL = r'(?is)^\s*"?\s*Jurisdiction by Geography\s*:(.*)$'
PLAIN_LABEL = r'(?is)^\s*"?\s*Jurisdiction\s*:(.*)$'

QUARANTINE_REASONS = ("no_label", "no_header", "no_year_column", "no_counts")


def settle(df: DataFrame) -> DataFrame:
    """Pin the current columns as computed values.

    The optimizer inlines a projected expression into every later expression that
    uses it, and pushes filters below projections by substituting expressions. For
    the large array expressions of the parse this would decode and split a file many
    times per row. Passing the row through a one-element ``inline`` (a generator)
    stops both: later steps read the values the generator produced.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, unquoting quoted ones."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def strip_space_quotes(c: Column) -> Column:
    return F.regexp_replace(c, r'^[\s"]+|[\s"]+$', "")


def split_lines(text: Column) -> Column:
    """Lines split at \\n with a trailing \\r removed from each."""
    return F.transform(F.split(text, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))


def report_documents(reports: DataFrame) -> DataFrame:
    """Keep ``.csv`` files (extension in any case) and decode their Latin-1 bytes into lines.

    Input columns: report_id, path, kind, state, content (BINARY).
    """
    return settle(reports
                  .where(F.col("path").rlike(r"(?i)\.csv$"))
                  .select("report_id", "path", "kind", "state",
                          split_lines(F.decode(F.col("content"), "ISO-8859-1")).alias("lines")))


def scan_report_files(spark: SparkSession, folder: str, kind: str | None = None,
                      state: str | None = None, recursive: bool = False) -> DataFrame:
    """Read a folder of report files as bytes (the text reader would mangle Latin-1).

    Gives the columns of the reports table: report_id (a 64-bit hash of the path),
    path, kind, state, content, modified_at.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", "*.[cC][sS][vV]")
          .option("recursiveFileLookup", str(recursive).lower())
          .load(folder))
    # File scans skip zero-length files; an empty report must still be seen (and
    # quarantined), so those are taken from the folder listing.
    return file_rows(df.drop("length").unionByName(empty_report_files(spark, folder, recursive)), kind, state)


def file_rows(files: DataFrame, kind: str | None = None, state: str | None = None) -> DataFrame:
    """Files read as bytes, with the columns of the reports table."""
    return files.select(
        F.xxhash64("path").alias("report_id"), "path",
        F.lit(kind).cast("string").alias("kind"), F.lit(state).cast("string").alias("state"),
        "content", F.col("modificationTime").alias("modified_at"))


def empty_report_files(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    """(path, modificationTime, content) of the zero-length .csv files of a folder."""
    import datetime as dt
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(root, recursive)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if st.getLen() == 0 and name.lower().endswith(".csv") and not name.startswith((".", "_")):
            out.append((st.getPath().toString(),
                        dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0), bytearray()))
    return spark.createDataFrame(out, "path string, modificationTime timestamp, content binary")


def _first_match_value(lines: Column, pattern: str) -> Column:
    """Value group of the first line matching ``pattern`` whose value is non-empty."""
    values = F.transform(lines, lambda l: F.when(l.rlike(pattern),
                                                 strip_space_quotes(F.regexp_extract(l, pattern, 1))))
    return F.get(F.filter(values, lambda v: v.isNotNull() & (v != "")), 0)


def report_label(lines: Column, max_lines: int = 100) -> Column:
    """Agency label from the first ``max_lines`` lines.

    The first 'Jurisdiction by Geography: <label>' line wins, else the first
    'Jurisdiction: <label>' line; case-insensitive, quotes optional. Null when neither.
    """
    head = F.slice(lines, 1, max_lines)
    return F.coalesce(_first_match_value(head, GEO_LABEL), _first_match_value(head, PLAIN_LABEL))


def _position(arr: Column, pred) -> Column:
    """1-based position of the first element satisfying ``pred`` (0 when none)."""
    return F.array_position(F.transform(arr, pred), True)


def _all_months(line: Column) -> Column:
    low = F.lower(line)
    return reduce(lambda a, b: a & b, [low.contains(m.lower()) for m in MONTH_NAMES])


def _four_digit_year(cell: Column) -> Column:
    t = F.trim(F.translate(cell, ",", ""))
    return F.when(t.rlike(r"^[0-9]{4}$"), t.try_cast("int"))


def report_layout(docs: DataFrame) -> DataFrame:
    """Per file: header rule and line, header names, data rows and the year column.

    Header: first line with 'Summary Month' (tier 1), else first with all twelve
    month names (tier 2), else first with the word 'year' (tier 3), case-insensitive.
    A lone 'Summary Date' line right below it is skipped; blank lines are ignored.
    Of data rows that repeat a year, the first counts.
    Year column: 'Summary Month', else 'Year', else the first digit-free name
    containing 'year', else the first column whose values are all four-digit numbers.
    """
    lines = F.col("lines")
    t1 = _position(lines, lambda l: l.contains("Summary Month"))
    t2 = _position(lines, _all_months)
    t3 = _position(lines, lambda l: l.rlike(r"(?i)\byear\b"))

    staged = settle(docs.select(
        "report_id", "path", "kind", "state", "lines",
        F.struct(t1.alias("t1"), t2.alias("t2"), t3.alias("t3")).alias("tiers")))
    t1, t2, t3 = F.col("tiers.t1"), F.col("tiers.t2"), F.col("tiers.t3")
    staged = staged.select(
        "report_id", "path", "kind", "state", "lines",
        F.when(t1 > 0, 1).when(t2 > 0, 2).when(t3 > 0, 3).alias("header_tier"),
        F.when(t1 > 0, t1).when(t2 > 0, t2).when(t3 > 0, t3).alias("header_line"))

    names = F.transform(csv_fields(F.get(lines, F.col("header_line") - 1)), lambda n: F.trim(n))
    skip = F.coalesce(F.get(lines, F.col("header_line")).rlike(r'(?i)^\s*"?summary date"?\s*$'), F.lit(False))
    start = F.col("header_line") + 1 + skip.cast("int")
    body = F.slice(lines, start, F.greatest(F.size(lines) - start + 1, F.lit(0)))
    rows = F.transform(F.filter(body, lambda l: F.trim(l) != ""), csv_fields)

    staged = settle(staged.select(
        "*",
        F.when(F.col("header_line").isNotNull(), names).alias("names"),
        F.when(F.col("header_line").isNotNull(), rows).alias("rows")))

    n = F.col("names")
    r = F.col("rows")
    by_value = F.array_position(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(n), F.lit(1))),
                    lambda i: (F.size(n) > 0) & F.forall(r, lambda row: F.coalesce(
                        _four_digit_year(F.get(row, i - 1)).isNotNull(), F.lit(False)))),
        True)
    pick = F.coalesce(
        F.nullif(F.array_position(n, "Summary Month"), F.lit(0)),
        F.nullif(F.array_position(n, "Year"), F.lit(0)),
        F.nullif(_position(n, lambda x: x.rlike(r"(?i)^[^0-9]*year[^0-9]*$")), F.lit(0)),
        F.nullif(by_value, F.lit(0)),
    )
    month_pos = F.array(*[F.array_position(n, m) for m in MONTH_NAMES])
    picked = settle(staged.select("*", pick.alias("year_pos"), month_pos.alias("month_pos")))
    row_years = F.transform(r, lambda row: _row_year(row, F.col("year_pos")))
    first_of_year = F.filter(r, lambda row, i: F.coalesce(
        F.array_position(row_years, _row_year(row, F.col("year_pos"))) == i + 1, F.lit(True)))
    return settle(picked.withColumns({"rows": first_of_year, "year_column": F.get(n, F.col("year_pos") - 1)}))


def _row_year(row: Column, year_pos: Column) -> Column:
    return _four_digit_year(F.get(row, year_pos - 1))


def with_parse_checks(layout: DataFrame, years: tuple[int, int] = (2018, 2023)) -> DataFrame:
    """Add the label, the ``cells`` (year, month, offences) of the study years, their number
    ``n_counts`` and the first failing ``reason`` (null for files that pass).

    A cell is a month column of a data row that holds an integer, commas aside. Blank and
    other cells are left out; zero and negative counts are kept.
    """
    year_pos = F.col("year_pos")

    def row_cells(row):
        cells = F.transform(F.col("month_pos"), lambda p, m0: F.struct(
            _row_year(row, year_pos).alias("year"), (m0 + 1).cast("int").alias("month"),
            F.when(p > 0, parse_integer(F.get(row, p - 1))).alias("offences")))
        return F.filter(cells, lambda cell: cell["offences"].isNotNull())

    in_study = F.filter("rows", lambda row: F.coalesce(_row_year(row, year_pos).between(*years), F.lit(False)))
    cells = F.coalesce(F.flatten(F.transform(in_study, row_cells)), F.array().cast("array<struct<year:int,month:int,offences:bigint>>"))
    df = settle(layout.withColumns({"label": report_label(F.col("lines")), "cells": cells}))
    df = df.withColumn("n_counts", F.size("cells").cast("bigint"))
    reason = (F.when(F.col("label").isNull(), F.lit("no_label"))
               .when(F.col("header_line").isNull(), F.lit("no_header"))
               .when(F.col("year_pos").isNull(), F.lit("no_year_column"))
               .when(F.col("n_counts") == 0, F.lit("no_counts")))
    return df.withColumn("reason", reason)


def parsed_reports(reports: DataFrame, years: tuple[int, int] = (2018, 2023)) -> DataFrame:
    """One narrow row per ``.csv`` report: what was found in it and its count cells, without its text."""
    parsed = with_parse_checks(report_layout(report_documents(reports)), years)
    return parsed.select("report_id", "path", "kind", "state", "label", "header_tier", "header_line", "year_column",
                         "reason", "n_counts", "cells")


def report_month_cells(parsed: DataFrame) -> DataFrame:
    """Long count cells: report_id, year, month, offences."""
    return parsed.select("report_id", F.inline("cells"))
