"""Home value index: a wide table with one column per month end, made long.

Only the month columns of the study years are selected, so the Parquet scan reads
just those columns; the unpivot then runs inside the scan's stage.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import pad_zip
from panelforge.session import new_work_dir
from panelforge.sources.files import write_csv, write_table
from panelforge.sources.tables import Tables

YEARS = (2018, 2023)
MONTH_COLUMN = re.compile(r"^v_(\d{4})_(\d{2})_(\d{2})$")


def period_columns(columns: list[str], years: tuple[int, int] = YEARS) -> list[str]:
    """Month columns (v_YYYY_MM_DD) whose year lies in the range."""
    out = []
    for c in columns:
        m = MONTH_COLUMN.match(c)
        if m and years[0] <= int(m.group(1)) <= years[1]:
            out.append(c)
    return out


def monthly_long(wide: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(ZIP, Date, ZHVI, Year, Month) for every row with a region name and study month."""
    cols = period_columns(wide.columns, years)
    base = wide.where(F.col("region_name").isNotNull()).select("region_name", *cols)
    long = base.unpivot(["region_name"], cols, "col", "ZHVI")
    date = F.to_date(F.substring(F.col("col"), 3, 10), "yyyy_MM_dd")
    return long.select(pad_zip(F.col("region_name")).alias("ZIP"), date.alias("Date"),
                       F.col("ZHVI").cast("double"),
                       F.year(date).cast("int").alias("Year"), F.month(date).cast("int").alias("Month"))


def annual_long(monthly: DataFrame) -> DataFrame:
    """(zip, year, value): mean of a year's non-null months; null when all are null."""
    return monthly.groupBy(F.col("ZIP").alias("zip"), F.col("Year").alias("year")) \
                  .agg(F.avg("ZHVI").alias("value"))


def annual_wide(annual: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(RegionName, one DOUBLE column per study year)."""
    ys = list(range(years[0], years[1] + 1))
    w = annual.groupBy(F.col("zip").alias("RegionName")).pivot("year", ys).agg(F.first("value"))
    return w.select("RegionName", *[F.col(str(y)).cast("double").alias(str(y)) for y in ys])


# --------------------------------------------------------------------------- tables

def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_long(Tables(spark, data_dir).home_values)


def home_values_monthly_long(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide index as one row per ZIP and study month; writes the long table."""
    out = out_dir or new_work_dir(spark, "home_values_monthly")
    t = write_table(_monthly(spark, data_dir), os.path.join(out, "table"))
    write_csv(t, os.path.join(out, "csv"), order_by=["ZIP", "Date"])
    return t.orderBy("ZIP", "Date")


def home_values_annual_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean home value per padded ZIP, long, all-missing years kept as nulls."""
    return annual_long(_monthly(spark, data_dir))


def home_values_annual_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean home value per padded ZIP, one column per study year."""
    return annual_wide(annual_long(_monthly(spark, data_dir)))


# --------------------------------------------------------------------------- the same results in SQL
# DuckDB statements over the input tables that state what the home value tables hold.

HOME_VALUES_MONTHLY_LONG_SQL = r"""
WITH s AS (
  SELECT region_name, COLUMNS('^v_(2018|2019|2020|2021|2022|2023)_[0-9]{2}_[0-9]{2}$')
  FROM home_values WHERE region_name IS NOT NULL
), u AS (
  FROM s UNPIVOT INCLUDE NULLS (zhvi FOR col IN (COLUMNS(* EXCLUDE (region_name))))
)
SELECT CASE WHEN length(region_name) < 5 THEN lpad(region_name, 5, '0') ELSE region_name END AS "ZIP",
       CAST(strptime(substr(col, 3), '%Y_%m_%d') AS DATE) AS "Date",
       CAST(zhvi AS DOUBLE) AS "ZHVI",
       CAST(substr(col, 3, 4) AS INTEGER) AS "Year",
       CAST(substr(col, 8, 2) AS INTEGER) AS "Month"
FROM u
ORDER BY "ZIP", "Date"
"""

HOME_VALUES_ANNUAL_LONG_SQL = f"""
SELECT "ZIP" AS zip, "Year" AS year, avg("ZHVI") AS value
FROM ({HOME_VALUES_MONTHLY_LONG_SQL}) m
GROUP BY "ZIP", "Year"
"""

HOME_VALUES_ANNUAL_WIDE_SQL = f"""
SELECT zip AS "RegionName",
       max(value) FILTER (WHERE year = 2018) AS "2018",
       max(value) FILTER (WHERE year = 2019) AS "2019",
       max(value) FILTER (WHERE year = 2020) AS "2020",
       max(value) FILTER (WHERE year = 2021) AS "2021",
       max(value) FILTER (WHERE year = 2022) AS "2022",
       max(value) FILTER (WHERE year = 2023) AS "2023"
FROM ({HOME_VALUES_ANNUAL_LONG_SQL}) a
GROUP BY zip
"""
