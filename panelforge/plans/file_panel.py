"""The training panel assembled from published files, as separate jobs hand it over.

Each upstream job publishes a CSV file (combined rates, wide income, opening counts,
monthly home values). This job reads those files back with every column as text,
finds the columns it needs by synonym, parses months and numbers leniently (bad
values become null), and joins the four sources on ZIP and period exactly like the
table-based panel. It lets a team swap any upstream file for another export of the
same data, such as a file with other header names, without touching the join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import (extract_zip, format_month_year, pad_zip, parse_month_year,
                                         parse_number, round_half_even)
from panelforge.operators import frames as Fr
from panelforge.plans import business, home_values, income, rate_tables
from panelforge.plans.panel import PANEL_COLUMNS
from panelforge.session import new_work_dir
from panelforge.sources.files import scan_csv

YEARS = (2018, 2023)

# Accepted column names, tried in order after trimming and ignoring case.
ZIP_NAMES = ["zipcode", "zip", "zip_code", "zcta"]
RATE_NAMES = ["crime rate per 1000", "crime_rate_per_1000", "crimerateper1000"]
MONTH_NAMES = ["month", "month/year", "month_year"]
BUSINESS_ZIP_NAMES = ZIP_NAMES + ["postal_code"]
COUNT_NAMES = ["business_count", "count", "businesses"]
HOME_ZIP_NAMES = ZIP_NAMES + ["regionname", "rregionname"]
HOME_VALUE_NAMES = ["zhvi", "zhcvi"]


def rates_from_file(df: DataFrame, years=YEARS) -> DataFrame:
    """(zip, year, month, crime_rate_per_1000) from a rate file: month as 'M/YYYY',
    rate as a number ('N/A' and other text become null); rows outside the years or
    without a ZIP are dropped."""
    r = Fr.resolve_columns(Fr.normalize_headers(df), {
        "zip": ZIP_NAMES, "month": MONTH_NAMES, "rate": RATE_NAMES}, ignore_spaces=True)
    ym = parse_month_year(F.col("month"))
    out = r.select(extract_zip(F.col("zip")).alias("zip"), ym["year"].alias("year"), ym["month"].alias("month"),
                   parse_number(Fr.sentinel_to_null(F.col("rate"))).alias("crime_rate_per_1000"))
    return Fr.filter_period(out.where(F.col("zip").isNotNull()), "year", years, "month")


def income_from_wide_file(df: DataFrame, years=YEARS) -> DataFrame:
    """(zip, year, median_income) from a wide income file with one column per year;
    years absent from the file are missing, 'N/A' cells are null."""
    w = Fr.normalize_headers(df, "lower")
    zip_col = Fr.find_column(w.columns, ZIP_NAMES)
    if zip_col is None:
        raise ValueError(f"no ZIP column; columns: {w.columns}")
    ys = [str(y) for y in range(years[0], years[1] + 1)]
    w = Fr.ensure_columns(w, {y: "string" for y in ys})
    long = Fr.unpivot_periods(w, [zip_col], ys, "year", "value")
    return long.select(pad_zip(F.col(f"`{zip_col}`")).alias("zip"), F.col("year").cast("int").alias("year"),
                       parse_number(Fr.sentinel_to_null(F.col("value"))).alias("median_income"))


def openings_from_file(df: DataFrame, years=YEARS) -> DataFrame:
    """(zip, year, business_count) of the study years from an opening count file."""
    r = Fr.resolve_columns(Fr.normalize_headers(df), {
        "zip": BUSINESS_ZIP_NAMES, "year": ["year"], "count": COUNT_NAMES})
    out = r.select(extract_zip(F.col("zip")).alias("zip"), parse_number(F.col("year")).cast("int").alias("year"),
                   parse_number(F.col("count")).cast("bigint").alias("business_count"))
    return Fr.filter_period(out.where(F.col("zip").isNotNull()), "year", years)


def home_values_from_file(df: DataFrame, years=YEARS) -> DataFrame:
    """(zip, year, month, ZHVI) from a long monthly index file; repeated ZIP-months
    are averaged and the value rounded to 2 places."""
    r = Fr.resolve_columns(Fr.normalize_headers(df), {
        "zip": HOME_ZIP_NAMES, "year": ["year"], "month": ["month"], "zhvi": HOME_VALUE_NAMES})
    out = r.select(extract_zip(F.col("zip")).alias("zip"), parse_number(F.col("year")).cast("int").alias("year"),
                   parse_number(F.col("month")).cast("int").alias("month"),
                   parse_number(F.col("zhvi")).alias("zhvi"))
    out = Fr.filter_period(out.where(F.col("zip").isNotNull()), "year", years, "month")
    return out.groupBy("zip", "year", "month").agg(round_half_even(F.avg("zhvi"), 2).alias("ZHVI"))


def source_totals_from_file(df: DataFrame, years=YEARS) -> DataFrame:
    """(zip, year, month, total, has_value) of one source's rate file: the sum of its
    numeric rates per ZIP and month (0.0 if none) and whether any was a number.
    Months are grouped by their parsed year and month, not by their text."""
    return Fr.sum_with_presence(rates_from_file(df, years), ["zip", "year", "month"], "crime_rate_per_1000")


def combine_sources(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer join of two sources' totals: the rate is the sum with an absent side
    as 0, rounded to 4 places, and null when neither side had a number."""
    keys = ["zip", "year", "month"]
    j = a.alias("a").join(b.alias("b"), keys, "full")
    any_value = F.coalesce(F.col("a.has_value"), F.lit(False)) | F.coalesce(F.col("b.has_value"), F.lit(False))
    total = F.coalesce(F.col("a.total"), F.lit(0.0)) + F.coalesce(F.col("b.total"), F.lit(0.0))
    return j.select(*keys, F.when(any_value, round_half_even(total, 4)).alias("crime_rate_per_1000"))


def combined_rates_from_files(spark: SparkSession, police_csv: str, sheriff_csv: str, years=YEARS) -> DataFrame:
    """(month, zipcode, crime_rate_per_1000) from the two sources' rate files, sorted by
    ZIP then time."""
    def read(p):
        return scan_csv(spark, p, null_text="\u0000")
    c = combine_sources(source_totals_from_file(read(police_csv), years),
                        source_totals_from_file(read(sheriff_csv), years))
    return Fr.sort_panel(c, "zip", "year", "month").select(
        format_month_year(F.col("year"), F.col("month")).alias("month"), F.col("zip").alias("zipcode"),
        "crime_rate_per_1000")


def combined_zip_month_rates_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the police and sheriff jobs on the input tables, then combine the rate files
    they wrote."""
    out = out_dir or new_work_dir(spark, "combined_from_files")
    police, sheriff = os.path.join(out, "police"), os.path.join(out, "sheriff")
    rate_tables.police_zip_month_rates(spark, data_dir, police)
    rate_tables.sheriff_zip_month_rates(spark, data_dir, sheriff)
    return combined_rates_from_files(spark, os.path.join(police, "csv"), os.path.join(sheriff, "csv"))


def panel_from_files(spark: SparkSession, rates_csv: str, income_csv: str, openings_csv: str,
                     home_values_csv: str, years=YEARS) -> DataFrame:
    """The panel's published columns from the four files, sorted by ZIP then time."""
    def read(p):
        return scan_csv(spark, p, null_text="\u0000")
    base = rates_from_file(read(rates_csv), years)
    p = (base.join(income_from_wide_file(read(income_csv), years), ["zip", "year"], "left")
             .join(openings_from_file(read(openings_csv), years), ["zip", "year"], "left")
             .join(home_values_from_file(read(home_values_csv), years), ["zip", "year", "month"], "left"))
    p = Fr.sort_panel(p, "zip", "year", "month")
    return p.select(format_month_year(F.col("year"), F.col("month")).alias("month/year"), "zip",
                    "median_income", "crime_rate_per_1000", "business_count", "ZHVI")


def zip_month_panel_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the four publishing jobs on the input tables, then build the panel from the
    files they wrote."""
    out = out_dir or new_work_dir(spark, "panel_from_files")
    parts = {n: os.path.join(out, n) for n in ("rates", "income", "openings", "home_values")}
    rate_tables.combined_zip_month_rates(spark, data_dir, parts["rates"])
    income.income_wide_clean(spark, data_dir, parts["income"])
    business.business_openings_by_zip_year(spark, data_dir, parts["openings"])
    home_values.home_values_monthly_long(spark, data_dir, parts["home_values"])
    p = panel_from_files(spark, *[os.path.join(parts[n], "csv") for n in ("rates", "income", "openings",
                                                                           "home_values")])
    return p.select(*[F.col(f"`{c}`") for c in PANEL_COLUMNS])
