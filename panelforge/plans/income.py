"""Median household income per ZIP and year from yearly survey extract lines.

Extract lines carry the file name, a geography id, an area name and the income
estimate as text. The ZIP rule is decided per file (area name if any names a ZIP area,
else the geography id), which is a small per-file aggregate joined back by name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import pad_zip, parse_decimal, plain_decimal_text, year_in_name
from panelforge.operators.frames import ensure_columns, resolve_columns
from panelforge.session import new_work_dir
from panelforge.sources.files import scan_yearly_files, write_csv, write_table
from panelforge.sources.tables import Tables

YEARS = (2018, 2023)


def _nonempty(c):
    return F.when(c != "", c)


def income_lines(extracts: DataFrame) -> DataFrame:
    """Every extract line with year, the file's ZIP rule, its ZIP and parsed value."""
    rule = extracts.groupBy("file_name").agg(
        F.when(F.count_if(F.col("name").contains("ZCTA5")) > 0, F.lit("name")).otherwise(F.lit("geo_id")).alias("rule"))
    from_name = _nonempty(F.regexp_extract(F.col("name"), r"ZCTA5\s*([0-9]{5})", 1))
    from_geo = F.coalesce(_nonempty(F.regexp_extract(F.col("geo_id"), r"US([0-9]{5})", 1)),
                          F.regexp_substr(F.col("geo_id"), F.lit("[0-9]{5}")))
    return (extracts.join(rule, "file_name")
            .select("file_name", "line_no", "rule",
                    year_in_name(F.col("file_name")).alias("year"),
                    F.when(F.col("rule") == "name", from_name).otherwise(from_geo).alias("zipcode"),
                    parse_decimal(F.col("s1903_c03_001e"), ",+").alias("median_income")))


def income_by_zip_year(lines: DataFrame) -> DataFrame:
    """(zipcode, year, median_income): mean of the usable lines of each ZIP and year."""
    ok = lines.where(F.col("zipcode").isNotNull() & F.col("median_income").isNotNull()
                     & F.col("year").isNotNull())
    return ok.groupBy("zipcode", "year").agg(F.avg("median_income").alias("median_income"))


def income_file_rules(lines: DataFrame) -> DataFrame:
    """Per file: year, ZIP rule, line count and usable line count."""
    usable = F.col("zipcode").isNotNull() & F.col("median_income").isNotNull()
    return lines.groupBy("file_name").agg(
        F.first("year").alias("year"), F.first("rule").alias("rule"),
        F.count(F.lit(1)).alias("lines"), F.count_if(usable).alias("usable"))


def income_wide(clean: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """One row per ZIP with any value, one DOUBLE column per study year."""
    ys = list(range(years[0], years[1] + 1))
    w = (clean.groupBy("zipcode").pivot("year", ys).agg(F.avg("median_income")))
    return w.select("zipcode", *[F.col(str(y)).cast("double").alias(str(y)) for y in ys])


def income_wide_text(wide: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """The wide table as text: every study year present, 'N/A' for missing cells, plain
    decimals otherwise; columns are the years, then zipcode."""
    ys = [str(y) for y in range(years[0], years[1] + 1)]
    cols = []
    for y in ys:
        src = F.col(y) if y in wide.columns else F.lit(None).cast("double")
        cols.append(F.coalesce(plain_decimal_text(src), F.lit("N/A")).alias(y))
    return wide.select(*cols, F.col("zipcode"))


def income_long(wide: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(ZIP, Year, Income): one row per ZIP and study year, padded ZIP, nulls kept."""
    ys = [str(y) for y in range(years[0], years[1] + 1)]
    long = wide.unpivot(["zipcode"], ys, "Year", "Income")
    return long.select(pad_zip(F.col("zipcode")).alias("ZIP"), F.col("Year").cast("int"),
                       F.col("Income").cast("double"))


def income_monthly(long: DataFrame) -> DataFrame:
    """(zip, year, month, median_income): each yearly value repeated over its 12 months."""
    return long.select(F.col("ZIP").alias("zip"), F.col("Year").alias("year"),
                       F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
                       F.col("Income").alias("median_income"))


def income_profile(clean: DataFrame) -> DataFrame:
    """Rows and exact distinct ZIPs per year, plus a total row with a null year."""
    return clean.rollup("year").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct("zipcode").alias("distinct_zips"))


def extract_file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of extract files as published, one file per year, in the form of the extracts table.

    Files may order their columns in any way and lack either the area name or the geography id.
    """
    lines = ensure_columns(scan_yearly_files(spark, path, required=("S1903_C03_001E",)), {"GEO_ID": "string", "NAME": "string"})
    columns = resolve_columns(lines, {name: [name] for name in ("file_name", "geo_id", "name", "s1903_c03_001e")})
    return columns.withColumn("line_no", F.lit(None).cast("int"))


# --------------------------------------------------------------------------- tables

def income_from_extract_files(spark: SparkSession, path: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Clean median income per ZIP and year from a folder of extract files; written as a table
    and as CSV sorted by ZIP and year."""
    out = out_dir or new_work_dir(spark, "income_from_extract_files")
    table = write_table(income_by_zip_year(income_lines(extract_file_lines(spark, path))), os.path.join(out, "table"))
    text = table.withColumn("median_income", plain_decimal_text(F.col("median_income")))
    write_csv(text, os.path.join(out, "csv"), order_by=["zipcode", "year"])
    return table


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_by_zip_year(income_lines(Tables(spark, data_dir).income_extracts))


def income_by_zip_year_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean median income per ZIP and year; written as a table and returned from it."""
    out = out_dir or new_work_dir(spark, "income_by_zip_year")
    return write_table(_clean(spark, data_dir), os.path.join(out, "table"))


def income_file_zip_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: its year and which column supplies the ZIP."""
    return income_file_rules(income_lines(Tables(spark, data_dir).income_extracts))


def income_wide_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income pivoted to one row per ZIP and one column per study year, sorted by ZIP."""
    return income_wide(_clean(spark, data_dir)).orderBy("zipcode")


def income_wide_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide income table published as CSV text with 'N/A' for missing cells."""
    out = out_dir or new_work_dir(spark, "income_wide_clean")
    text = income_wide_text(income_wide(_clean(spark, data_dir)))
    path = os.path.join(out, "csv")
    write_csv(text, path, order_by=["zipcode"], null_text="N/A")
    return spark.read.schema(text.schema).option("header", True).option("nullValue", None).csv(path)


def income_long_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long income with five-character ZIPs, six rows per ZIP, missing cells kept."""
    return income_long(income_wide(_clean(spark, data_dir)))


def income_monthly_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly income repeated over the twelve months of each year."""
    return income_monthly(income_long(income_wide(_clean(spark, data_dir))))


def income_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ZIPs of the clean income table, per year and overall."""
    return income_profile(_clean(spark, data_dir))


# --------------------------------------------------------------------------- the same results in SQL
# DuckDB statements over the input tables (registered as views under their names) that
# state what the income tables hold; the tests compare the Spark jobs with them.

INCOME_LINES_SQL = r"""
WITH rule AS (
  SELECT file_name, count(*) FILTER (WHERE contains(name, 'ZCTA5')) > 0 AS by_name FROM income_extracts GROUP BY file_name
), parsed AS (
  SELECT e.file_name, e.line_no, r.by_name,
         TRY_CAST(regexp_extract(e.file_name, '20[0-9]{2}') AS INTEGER) AS year,
         CASE WHEN r.by_name THEN nullif(regexp_extract(e.name, 'ZCTA5\s*([0-9]{5})', 1), '')
              ELSE coalesce(nullif(regexp_extract(e.geo_id, 'US([0-9]{5})', 1), ''),
                            nullif(regexp_extract(e.geo_id, '[0-9]{5}'), '')) END AS zipcode,
         trim(replace(replace(e.s1903_c03_001e, ',', ''), '+', '')) AS txt
  FROM income_extracts e JOIN rule r USING (file_name)
)
SELECT file_name, line_no, by_name, year, zipcode,
       CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(txt AS DOUBLE) END AS v
FROM parsed
"""

INCOME_BY_ZIP_YEAR_SQL = f"""
SELECT zipcode, year, avg(v) AS median_income
FROM ({INCOME_LINES_SQL}) l
WHERE zipcode IS NOT NULL AND v IS NOT NULL AND year IS NOT NULL
GROUP BY zipcode, year
"""

INCOME_FILE_ZIP_RULE_SQL = f"""
SELECT file_name, any_value(year) AS year,
       CASE WHEN bool_or(by_name) THEN 'name' ELSE 'geo_id' END AS rule,
       count(*) AS lines, count(*) FILTER (WHERE zipcode IS NOT NULL AND v IS NOT NULL) AS usable
FROM ({INCOME_LINES_SQL}) l
GROUP BY file_name
"""

INCOME_WIDE_BY_YEAR_SQL = f"""
SELECT zipcode,
       max(median_income) FILTER (WHERE year = 2018) AS "2018",
       max(median_income) FILTER (WHERE year = 2019) AS "2019",
       max(median_income) FILTER (WHERE year = 2020) AS "2020",
       max(median_income) FILTER (WHERE year = 2021) AS "2021",
       max(median_income) FILTER (WHERE year = 2022) AS "2022",
       max(median_income) FILTER (WHERE year = 2023) AS "2023"
FROM ({INCOME_BY_ZIP_YEAR_SQL}) c
WHERE year BETWEEN 2018 AND 2023
GROUP BY zipcode
ORDER BY zipcode
"""

INCOME_LONG_PADDED_SQL = f"""
SELECT CASE WHEN length(w.zipcode) < 5 THEN lpad(w.zipcode, 5, '0') ELSE w.zipcode END AS "ZIP",
       y.year AS "Year", c.median_income AS "Income"
FROM (SELECT DISTINCT zipcode FROM ({INCOME_BY_ZIP_YEAR_SQL}) a WHERE year BETWEEN 2018 AND 2023) w
CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2018, 2024)) y
LEFT JOIN ({INCOME_BY_ZIP_YEAR_SQL}) c ON c.zipcode = w.zipcode AND c.year = y.year
"""

INCOME_MONTHLY_EXPANDED_SQL = f"""
SELECT l."ZIP" AS zip, l."Year" AS year, CAST(m.range AS INTEGER) AS month, l."Income" AS median_income
FROM ({INCOME_LONG_PADDED_SQL}) l CROSS JOIN range(1, 13) m
"""

INCOME_PROFILE_BY_YEAR_SQL = f"""
SELECT year, count(*) AS rows, count(DISTINCT zipcode) AS distinct_zips
FROM ({INCOME_BY_ZIP_YEAR_SQL}) c
GROUP BY ROLLUP (year)
"""
