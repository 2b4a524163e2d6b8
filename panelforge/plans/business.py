"""Business openings per ZIP and year, dated by each business's first review.

The first review is a per-business minimum, which Spark aggregates partially on the
map side, so a business holding a large share of all reviews costs no more than any
other. Only one row per business crosses the shuffle and reaches the join.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import extract_zip, parse_review_time, strict_zip
from panelforge.session import new_work_dir
from panelforge.sources.files import scan_jsonl, write_csv, write_table
from panelforge.sources.tables import Tables

YEARS = (2018, 2023)


def valid_zip_businesses(businesses: DataFrame) -> DataFrame:
    """(business_id, postal_code) of businesses whose trimmed code is exactly five digits."""
    return businesses.select("business_id", strict_zip(F.col("postal_code")).alias("postal_code")) \
                     .where(F.col("postal_code").isNotNull())


def zip_extraction(businesses: DataFrame) -> DataFrame:
    """(business_id, zip_lenient, zip_strict): first five-digit run versus the strict rule."""
    return businesses.select("business_id", extract_zip(F.col("postal_code")).alias("zip_lenient"),
                             strict_zip(F.col("postal_code")).alias("zip_strict"))


# Date text of the usual shape: 'YYYY-MM-DD HH:MM:SS', either separator in the date.
WELL_FORMED_DATE = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _digits(c: Column, pos: int, n: int) -> Column:
    return F.substring(c, pos, n).cast("bigint")


def date_text_key(c: Column) -> Column:
    """A BIGINT that orders well-formed date texts exactly as their bytes do.

    Mixed radix over the variable positions: four year digits, the separator ('-'
    before '/'), two digits, the separator, then day, hour, minute and second digits.
    """
    slash4 = (F.substring(c, 5, 1) == "/").cast("bigint")
    slash7 = (F.substring(c, 8, 1) == "/").cast("bigint")
    k = _digits(c, 1, 4) * 2 + slash4
    k = (k * 100 + _digits(c, 6, 2)) * 2 + slash7
    for pos in (9, 12, 15, 18):
        k = k * 100 + _digits(c, pos, 2)
    return k


def date_text_of_key(k: Column) -> Column:
    """The date text a ``date_text_key`` value came from."""
    parts = {}
    for name in ("ss", "mi", "hh", "dd"):
        parts[name] = F.lpad((k % 100).cast("string"), 2, "0")
        k = F.floor(k / 100)
    sep7 = F.when(k % 2 == 1, F.lit("/")).otherwise(F.lit("-"))
    k = F.floor(k / 2)
    mm = F.lpad((k % 100).cast("string"), 2, "0")
    k = F.floor(k / 100)
    sep4 = F.when(k % 2 == 1, F.lit("/")).otherwise(F.lit("-"))
    yyyy = F.lpad(F.floor(k / 2).cast("string"), 4, "0")
    return F.concat(yyyy, sep4, mm, sep7, parts["dd"], F.lit(" "), parts["hh"], F.lit(":"),
                    parts["mi"], F.lit(":"), parts["ss"])


def earliest_date_text(reviews: DataFrame) -> DataFrame:
    """(business_id, d): the smallest date text of each business, in byte order.

    Well-formed dates are compared through ``date_text_key``, a number, so Spark
    aggregates them with hash tables and partial map-side minima; a business holding a
    large share of all reviews then costs no more than any other. Only the rare other
    texts (empty, garbage) take the text minimum, and the two candidates per business
    are compared as text at the end.
    """
    ok = F.coalesce(F.col("date").rlike(WELL_FORMED_DATE), F.lit(False))
    shaped = reviews.where(ok).groupBy("business_id").agg(F.min(date_text_key(F.col("date"))).alias("k")) \
                    .select("business_id", date_text_of_key(F.col("k")).alias("d"))
    other = reviews.where(~ok).groupBy("business_id").agg(F.min("date").alias("d"))
    return shaped.unionByName(other).groupBy("business_id").agg(F.min("d").alias("d"))


def first_reviews(reviews: DataFrame) -> DataFrame:
    """(business_id, first_review, year): the smallest date text per business, parsed.

    The minimum is taken as text (byte order), then parsed; a minimum that does not
    parse drops the business. Repeated rows cannot change a minimum.
    """
    m = earliest_date_text(reviews)
    ts = parse_review_time(F.col("d"))
    return m.select("business_id", ts.alias("first_review")).where(F.col("first_review").isNotNull()) \
            .withColumn("year", F.year("first_review").cast("int"))


def openings(first: DataFrame, valid: DataFrame) -> DataFrame:
    """(postal_code, year, business_count) of businesses by year of first review."""
    return first.join(valid, "business_id").groupBy("postal_code", "year") \
                .agg(F.count(F.lit(1)).alias("business_count"))


def openings_in_period(counts: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Opening counts cut to the study years, after the minimum over all years."""
    return counts.where(F.col("year").between(*years))


# --------------------------------------------------------------------------- tables

def _openings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return openings(first_reviews(t.reviews), valid_zip_businesses(t.businesses))


def business_valid_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records with a valid five-digit postal code."""
    return valid_zip_businesses(Tables(spark, data_dir).businesses)


def business_zip_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient and strict ZIPs of every business."""
    return zip_extraction(Tables(spark, data_dir).businesses)


def first_review_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest review date of each business, as text minimum then parsed."""
    return first_reviews(Tables(spark, data_dir).reviews)


def business_openings_by_zip_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Businesses per ZIP by year of first review; writes the counts table (CSV too)."""
    out = out_dir or new_work_dir(spark, "business_openings")
    t = write_table(_openings(spark, data_dir), os.path.join(out, "table"))
    write_csv(t, os.path.join(out, "csv"), order_by=["postal_code", "year"])
    return t.orderBy("postal_code", "year")


def business_openings_study_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening counts of the study years only."""
    return openings_in_period(_openings(spark, data_dir)).orderBy("postal_code", "year")


BUSINESS_LINE = "business_id string, postal_code string"
REVIEW_LINE = "business_id string, date string"


def openings_from_json_lines(spark: SparkSession, businesses: str, reviews: str, out_dir: str | None = None) -> DataFrame:
    """Businesses per ZIP by year of first review, from JSON Lines files of both.

    Writes the counts (table and CSV) and ``broken_lines`` (file_name, line): lines that aren't
    JSON objects of the needed form. These don't count, and don't stop the job. Each file is
    parsed once, and only the needed columns are stored.
    """
    out = out_dir or new_work_dir(spark, "openings_from_json_lines")
    business_lines = write_table(scan_jsonl(spark, businesses, BUSINESS_LINE), os.path.join(out, "business_lines"))
    review_lines = write_table(scan_jsonl(spark, reviews, REVIEW_LINE), os.path.join(out, "review_lines"))
    broken = business_lines.select("file_name", "broken").unionByName(review_lines.select("file_name", "broken"))
    write_table(broken.where("broken is not null").withColumnRenamed("broken", "line"), os.path.join(out, "broken_lines"))
    usable = [lines.where("broken is null").select("row.*") for lines in (business_lines, review_lines)]
    counts = write_table(openings(first_reviews(usable[1]), valid_zip_businesses(usable[0])), os.path.join(out, "table"))
    write_csv(counts, os.path.join(out, "csv"), order_by=["postal_code", "year"])
    return counts.orderBy("postal_code", "year")


def business_turnover(businesses: DataFrame, reviews: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(postal_code, year, openings, closings, active) of each ZIP and study year with a business.

    A business opens in the year of its first review. One that is no longer open closes in the year
    of its last review, and is active in both years and those between.
    """
    last = (reviews.select("business_id", F.year(parse_review_time(F.col("date"))).alias("year"))
            .groupBy("business_id").agg(F.max("year").alias("last")))
    closed = businesses.where("is_open = 0").select("business_id").distinct().join(last, "business_id")
    lives = (first_reviews(reviews).select("business_id", F.col("year").alias("first"))
             .join(valid_zip_businesses(businesses), "business_id").join(closed, "business_id", "left"))
    active = F.explode(F.sequence(F.greatest("first", F.lit(years[0])), F.least(F.coalesce("last", F.lit(years[1])), F.lit(years[1]))))
    present = (F.col("first") <= years[1]) & (F.coalesce("last", F.lit(years[1])) >= years[0])
    return (lives.where(present).select("postal_code", "first", "last", active.alias("year")).groupBy("postal_code", "year")
            .agg(F.count_if(F.col("first") == F.col("year")).alias("openings"), F.count_if(F.col("last") == F.col("year")).alias("closings"),
                 F.count(F.lit(1)).alias("active")))


def business_turnover_by_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that open, close and trade in each ZIP and study year."""
    t = Tables(spark, data_dir)
    return business_turnover(t.businesses, t.reviews)


# --------------------------------------------------------------------------- the same results in SQL
# DuckDB statements over the input tables that state what the business tables hold.

BUSINESS_VALID_ZIPS_SQL = r"""
SELECT business_id, regexp_replace(postal_code, '^\s+|\s+$', '', 'g') AS postal_code
FROM businesses
WHERE regexp_full_match(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '[0-9]{5}')
"""

BUSINESS_ZIP_EXTRACTION_SQL = r"""
SELECT business_id,
       nullif(regexp_extract(postal_code, '[0-9]{5}'), '') AS zip_lenient,
       CASE WHEN regexp_full_match(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '[0-9]{5}')
            THEN regexp_replace(postal_code, '^\s+|\s+$', '', 'g') END AS zip_strict
FROM businesses
"""

FIRST_REVIEW_PER_BUSINESS_SQL = r"""
WITH m AS (SELECT business_id, min(date) AS d FROM reviews GROUP BY business_id),
p AS (
  SELECT business_id,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(d, '%Y/%m/%d %H:%M:%S') END AS first_review
  FROM m
)
SELECT business_id, first_review, CAST(year(first_review) AS INTEGER) AS year
FROM p WHERE first_review IS NOT NULL
"""

BUSINESS_OPENINGS_BY_ZIP_YEAR_SQL = f"""
SELECT v.postal_code, f.year, count(*) AS business_count
FROM ({FIRST_REVIEW_PER_BUSINESS_SQL}) f JOIN ({BUSINESS_VALID_ZIPS_SQL}) v USING (business_id)
GROUP BY v.postal_code, f.year
ORDER BY v.postal_code, f.year
"""

BUSINESS_OPENINGS_STUDY_YEARS_SQL = f"""
SELECT * FROM ({BUSINESS_OPENINGS_BY_ZIP_YEAR_SQL}) o WHERE year BETWEEN 2018 AND 2023
ORDER BY postal_code, year
"""
