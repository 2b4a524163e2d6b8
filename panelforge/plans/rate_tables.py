"""Published tables of the report-to-rate job, each a function of (spark, data_dir).

``data_dir`` holds the input tables as Parquet (see ``panelforge.sources.tables``).
Tables the job must publish are written below ``out_dir`` (by default a fresh folder
under the session's checkpoint root) and returned read back from storage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.values import plain_decimal_text
from panelforge.plans.agencies import AgencyJob, agency_job, combined_rates, partial_rate_spells, source_totals
from panelforge.session import new_work_dir
from panelforge.sources.files import write_csv, write_table
from panelforge.sources.tables import Tables


def _job(spark: SparkSession, data_dir: str) -> AgencyJob:
    return agency_job(spark, data_dir)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_work_dir(spark, name)


def report_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every .csv report with its agency label (null when the preamble names none)."""
    return _job(spark, data_dir).catalog()


def report_layout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header rule, header line and year column found in each report, to audit layouts."""
    return _job(spark, data_dir).parsed().select(
        "report_id", F.col("header_tier").cast("int"), F.col("header_line").cast("int"), "year_column")


def report_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One offence count per report file, study year and month that has a count."""
    return _job(spark, data_dir).counts()


def run_counts() -> list[Column]:
    """What one row says of a run: .csv files seen, files failed, count rows of the files that passed."""
    passed = F.sum(F.when(F.col("reason").isNull(), F.col("n_counts")))
    return [F.count(F.lit(1)).alias("files"), F.count_if(F.col("reason").isNotNull()).alias("failed"),
            F.coalesce(passed, F.lit(0)).cast("bigint").alias("rows")]


def report_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files processed, files failed and count rows produced by a report run."""
    return _job(spark, data_dir).checks().agg(*run_counts())


def check_run(summary: dict) -> None:
    """An error if a run saw no report, or if none of its reports could be used."""
    if summary["files"] == 0:
        raise RuntimeError("no report files found")
    if summary["failed"] == summary["files"]:
        raise RuntimeError(f"every report file failed ({summary['files']} files)")


def write_quarantine(checks: DataFrame, out: str) -> DataFrame:
    """Write the failed reports of a run, and its summary, which is counted while they are written."""
    counted = Observation("report run")
    failed = checks.observe(counted, *run_counts()).where(F.col("reason").isNotNull()).select("report_id", "path", "reason")
    quarantine = write_table(failed, os.path.join(out, "quarantine"))
    summary = counted.get
    write_table(checks.sparkSession.createDataFrame([(summary["files"], summary["failed"], summary["rows"])], "files long, failed long, rows long"),
                os.path.join(out, "run_summary"))
    check_run(summary)
    return quarantine


def report_parse_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report files that cannot be parsed, with the first failing check.

    Writes the quarantine table and the run summary; an error if every file fails.
    """
    return write_quarantine(_job(spark, data_dir).checks(), _out(spark, out_dir, "report_parse_quarantine"))


def agency_city_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police report labels as the normalised city names used for place matching."""
    return _job(spark, data_dir).cities()


def agency_county_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheriff report labels as normalised county names, with a display form."""
    return _job(spark, data_dir).counties()


def agency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police agencies expanded to the component cities they serve."""
    return _job(spark, data_dir).components()


def gazetteer_base_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base names of gazetteer areas, as compared with agency labels."""
    return _job(spark, data_dir).bases().drop("ordinal")


def agency_name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token Jaccard scores of labels and same-state 2023 areas reaching the threshold."""
    return _job(spark, data_dir).similarity()


def agency_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer area matched to each agency component or county, with the tier."""
    return _job(spark, data_dir).matches().drop("kind")


def area_population_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """One population per area and study year, by source priority."""
    return _job(spark, data_dir).choice()


def agency_population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population served by each agency per study year; partial sums never appear."""
    return _job(spark, data_dir).population()


def agency_population_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched labels and years whose area has no usable population estimate."""
    return _job(spark, data_dir).population_failures()


def city_slug_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered name variants and slugs under which each city's ZIPs are looked up."""
    return _job(spark, data_dir).variants()


def agency_zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes each fully covered agency serves."""
    return _job(spark, data_dir).coverage()


def agency_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences per 1,000 residents of every resolved agency on the dense 72-month grid."""
    return _job(spark, data_dir).month_rates()


def agency_run_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report that ends up without rates, with the step to mend first.

    Writes the list, and per kind how many files were processed and failed and how many rate rows came out.
    """
    job, out = _job(spark, data_dir), _out(spark, out_dir, "agency_run_failures")
    failures = write_table(job.failures(), os.path.join(out, "failures"))
    rates = job.month_rates().groupBy("report_id").agg(F.count(F.lit(1)).alias("n"))
    summary = (job.resolution().join(rates, "report_id", "left").groupBy("kind")
               .agg(F.count(F.lit(1)).alias("files"), F.count("reason").alias("failed"), F.coalesce(F.sum("n"), F.lit(0)).alias("rate_rows")))
    write_table(summary, os.path.join(out, "run_summary"))
    return failures


def zip_partial_rate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a ZIP's combined rate is low only because an agency reported nothing."""
    job = _job(spark, data_dir)
    return partial_rate_spells(job.month_rates(), job.coverage())


def publish_zip_rates(job: AgencyJob, kind: str, out: str) -> DataFrame:
    """Write one kind's rate table, its quarantine (first failing step per file) and the
    run summary; return the rate table as stored."""
    resolution = write_table(job.resolution().where(F.col("kind") == kind), os.path.join(out, "resolution"))
    checks = job.checks().where(F.col("kind") == kind).select("report_id", "n_counts") \
                .join(resolution.select("report_id", "reason"), "report_id")
    summary = write_table(checks.agg(*run_counts()), os.path.join(out, "run_summary"))
    check_run(summary.first())
    write_table(resolution.where(F.col("reason").isNotNull()), os.path.join(out, "quarantine"))
    rates = job.zip_rates(kind).select("report_id", "month", "zipcode", "crime_rate_per_1000", "year", "month_no")
    stored = write_table(rates, os.path.join(out, "rates"))
    write_csv(stored.select("report_id", "month", "zipcode", "crime_rate_per_1000"), os.path.join(out, "csv"),
              order_by=["zipcode", "year", "month_no", "report_id"], bom=True)
    return stored


def police_zip_month_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole police job: monthly rate per 1,000 residents for every ZIP of each agency."""
    out = _out(spark, out_dir, "police_zip_month_rates")
    return publish_zip_rates(_job(spark, data_dir), "police", out).drop("year", "month_no")


def sheriff_zip_month_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole sheriff job: monthly rate per 1,000 county residents for every county ZIP."""
    out = _out(spark, out_dir, "sheriff_zip_month_rates")
    return publish_zip_rates(_job(spark, data_dir), "sheriff", out).drop("year", "month_no")


def rate_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, ZIP and month: total of the non-null rates and whether any existed."""
    job = _job(spark, data_dir)
    t = source_totals(job.zip_rates("police"), job.zip_rates("sheriff"))
    return t.select("source", "zipcode", F.format_string("%02d/%d", "month_no", "year").alias("month"),
                    "total", "has_value")


def combined_zip_month_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total police plus sheriff rate per ZIP and month, null when neither has a number.

    Also writes the table as CSV, sorted by ZIP and time.
    """
    job = _job(spark, data_dir)
    out = _out(spark, out_dir, "combined_zip_month_rates")
    c = write_table(combined_rates(job.zip_rates("police"), job.zip_rates("sheriff")),
                    os.path.join(out, "table"))
    write_csv(c.select("month", "zipcode", "crime_rate_per_1000"), os.path.join(out, "csv"),
              order_by=["zipcode", "year", "month_no"], null_text="N/A")
    return c.orderBy("zipcode", "year", "month_no").select("month", "zipcode", "crime_rate_per_1000")


RATE_FILE_COLUMNS = {"month": "Month", "zipcode": "Zipcode", "crime_rate_per_1000": "Crime rate per 1000"}


def write_rate_files(rates: DataFrame, path: str) -> None:
    """Write a rate table as CSV sorted by ZIP and time: three columns, N/A for a missing rate,
    and a byte order mark and the header at the start of each file."""
    text = F.coalesce(plain_decimal_text(F.col("crime_rate_per_1000")), F.lit("N/A"))
    write_csv(rates.withColumn("crime_rate_per_1000", text).select(*RATE_FILE_COLUMNS, "year", "month_no")
              .withColumnsRenamed(RATE_FILE_COLUMNS).select(*RATE_FILE_COLUMNS.values()),
              path, order_by=["Zipcode", "year", "month_no"], bom=True)


def rate_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of published rate files, as text."""
    header = ",".join(RATE_FILE_COLUMNS.values())
    return (spark.read.option("lineSep", "\n").text(path)
            .where(~F.col("value").isin(header, "\ufeff" + header)).select(F.col("value").alias("line")))


def agency_rate_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the police, sheriff and combined rates as CSV files for readers outside Spark,
    and return what the files say: (file, line), one row per data line."""
    job, out = _job(spark, data_dir), _out(spark, out_dir, "agency_rate_csv_export")
    police, sheriff = job.zip_rates("police"), job.zip_rates("sheriff")
    # adding 0.0 turns a sum of -0.0 into 0.0
    combined = combined_rates(police, sheriff).withColumn("crime_rate_per_1000", F.col("crime_rate_per_1000") + F.lit(0.0))
    tables = {"police": police, "sheriff": sheriff, "combined": combined}
    for name, rates in tables.items():
        write_rate_files(rates, os.path.join(out, name))
    return reduce(DataFrame.unionByName, [rate_file_lines(spark, os.path.join(out, name)).select(F.lit(name).alias("file"), "line")
                                          for name in tables])
