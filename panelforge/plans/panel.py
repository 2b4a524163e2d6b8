"""The ZIP-by-month training panel: offence rate, income, business openings, home value.

Keys come from the combined rate table; the other sources are left-joined, so a
ZIP-month without a rate never appears and a missing measure stays null. Annual
sources join on (zip, year) directly instead of being repeated over twelve months
first, which gives the same rows with a twelfth of the join input.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import extract_zip, format_month_year, pad_zip, plain_decimal_text, round_half_even
from panelforge.plans import business, home_values, income
from panelforge.plans.agencies import agency_job, combined_rates
from panelforge.session import new_work_dir
from panelforge.sources.files import write_csv
from panelforge.sources.tables import Tables

PANEL_COLUMNS = ["month/year", "zip", "median_income", "crime_rate_per_1000", "business_count", "ZHVI"]


def training_panel(rates: DataFrame, income_long: DataFrame, openings: DataFrame,
                   home_monthly: DataFrame) -> DataFrame:
    """Panel rows keyed by (zip, year, month) of ``rates``, plus the published columns.

    ``rates``: zipcode, year, month_no, crime_rate_per_1000 (combined table).
    ``income_long``: ZIP, Year, Income. ``openings``: postal_code, year, business_count.
    ``home_monthly``: ZIP, Year, Month, ZHVI (rounded to 2 places here).
    """
    base = rates.select(F.col("zipcode").alias("zip"), "year", F.col("month_no").alias("month"),
                        "crime_rate_per_1000").where(F.col("zip").isNotNull())
    inc = income_long.select(F.col("ZIP").alias("zip"), F.col("Year").alias("year"),
                             F.col("Income").alias("median_income"))
    biz = openings.select(extract_zip(F.col("postal_code")).alias("zip"), "year", "business_count") \
                  .where(F.col("zip").isNotNull())
    # Two index rows naming the same ZIP would multiply panel rows; they are averaged.
    hv = home_monthly.select(extract_zip(F.col("ZIP")).alias("zip"), F.col("Year").alias("year"),
                             F.col("Month").alias("month"), "ZHVI") \
                     .where(F.col("zip").isNotNull()) \
                     .groupBy("zip", "year", "month").agg(round_half_even(F.avg("ZHVI"), 2).alias("ZHVI"))
    p = base.join(inc, ["zip", "year"], "left").join(biz, ["zip", "year"], "left") \
            .join(hv, ["zip", "year", "month"], "left")
    return p.select(format_month_year(F.col("year"), F.col("month")).alias("month/year"), "zip",
                    "median_income", "crime_rate_per_1000", "business_count", "ZHVI", "year", "month")


def panel_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The inputs of ``training_panel`` from the raw tables: rates, income, openings, home values."""
    t = Tables(spark, data_dir)
    job = agency_job(spark, data_dir)
    rates = combined_rates(job.zip_rates("police"), job.zip_rates("sheriff"))
    # The clean long income joins directly: a ZIP-year absent here and a ZIP-year whose
    # wide cell is missing both leave the panel's income null, so the pivot to wide
    # and back (and its shuffle) is skipped.
    clean = income.income_by_zip_year(income.income_lines(t.income_extracts))
    inc = clean.where(F.col("year").between(*income.YEARS)).select(
        pad_zip(F.col("zipcode")).alias("ZIP"), F.col("year").alias("Year"), F.col("median_income").alias("Income"))
    opened = business.openings_in_period(business.openings(business.first_reviews(t.reviews),
                                                           business.valid_zip_businesses(t.businesses)))
    return rates, inc, opened, home_values.monthly_long(t.home_values)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel from the raw input tables, with helper columns year and month."""
    return training_panel(*panel_sources(spark, data_dir))


def zip_month_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published panel: six columns, sorted by ZIP then time."""
    return build_panel(spark, data_dir).orderBy("zip", "year", "month").select(*[F.col(f"`{c}`") for c in PANEL_COLUMNS])


def write_panel_files(panel: DataFrame, path: str) -> None:
    """Write the panel as CSV sorted by ZIP and time, with a byte order mark. A value that its source
    lacks is N/A; a missing rate is an empty field, as no rate was published."""
    def text(name: str) -> Column:
        return F.coalesce(plain_decimal_text(F.col(name)), F.lit("N/A")).alias(name)

    write_csv(panel.select("month/year", "zip", text("median_income"), plain_decimal_text(F.col("crime_rate_per_1000")).alias("crime_rate_per_1000"),
                           F.coalesce(F.col("business_count").cast("string"), F.lit("N/A")).alias("business_count"), text("ZHVI"), "year", "month")
              .select(*[F.col(f"`{c}`") for c in PANEL_COLUMNS]), path, order_by=["zip", "year", "month"], bom=True)


def zip_month_panel_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the panel as CSV files for readers outside Spark, and return what the files say."""
    path = os.path.join(out_dir or new_work_dir(spark, "zip_month_panel_csv"), "csv")
    write_panel_files(build_panel(spark, data_dir), path)
    return spark.read.option("header", True).schema(", ".join(f"`{c}` string" for c in PANEL_COLUMNS)).csv(path)


def panel_shape(panel: DataFrame) -> DataFrame:
    """(year, rows, columns, distinct_zips) per year and, with year null, overall."""
    n_cols = len(PANEL_COLUMNS)
    return panel.rollup("year").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct("zip").alias("distinct_zips")) \
                .select(F.col("year").cast("int"), "rows", F.lit(n_cols).alias("columns"), "distinct_zips")


def panel_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct ZIPs of the panel, per year and overall."""
    return panel_shape(build_panel(spark, data_dir))


def source_coverage(rates: DataFrame, income_long: DataFrame, openings: DataFrame, home_monthly: DataFrame) -> DataFrame:
    """Per ZIP and year that any source knows, what each of the four has for it.

    Takes the inputs of ``training_panel``. Each source marks its months as bits of a number,
    so one aggregate over all four, combined before the shuffle, tells how they overlap.
    """
    def marks(source: str, rows: DataFrame, zip_code: str, year: str, value: str, month: str | None = None) -> DataFrame:
        number = F.col(value).cast("double")
        bit = F.call_function("shiftleft", F.lit(1), F.col(month).cast("int") - 1) if month else F.lit(1)
        return rows.select(F.lit(source).alias("source"), pad_zip(F.col(zip_code)).alias("zip"), F.col(year).cast("int").alias("year"),
                           F.when(number.isNotNull() & ~F.isnan(number), bit).otherwise(0).alias("months"))

    parts = [marks("rates", rates, "zipcode", "year", "crime_rate_per_1000", "month_no"),
             marks("income", income_long, "ZIP", "Year", "Income"),
             marks("openings", openings, "postal_code", "year", "business_count"),
             marks("homes", home_monthly, "ZIP", "Year", "ZHVI", "Month")]
    known = reduce(DataFrame.unionByName, parts).where("zip is not null and (source = 'rates' or months != 0)")
    months = [F.coalesce(F.bit_or(F.when(F.col("source") == s, F.col("months"))), F.lit(0)).alias(s)
              for s in ("rates", "income", "openings", "homes")]
    seen = known.groupBy("zip", "year").agg(F.bool_or(F.col("source") == "rates").alias("in_panel"), *months)
    annual = (F.col("income") > 0) & (F.col("openings") > 0)
    return seen.select("zip", "year", "in_panel", F.bit_count("rates").alias("rate_months"),
                       (F.col("income") > 0).alias("has_income"), (F.col("openings") > 0).alias("has_openings"),
                       F.bit_count("homes").alias("home_value_months"),
                       F.when(annual, F.bit_count(F.col("rates").bitwiseAND(F.col("homes")))).otherwise(0).alias("complete_months"))


def panel_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ZIPs and years the panel loses or leaves incomplete, and for want of which source."""
    return source_coverage(*panel_sources(spark, data_dir))
