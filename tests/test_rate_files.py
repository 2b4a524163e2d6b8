"""Published rate files and the coverage of the panel's sources, on small made-up tables."""

import datetime as dt
import glob

import pytest

from support import data_dir
from panelforge.plans.agencies import partial_rate_spells
from panelforge.plans.panel import source_coverage
from panelforge.plans.rate_tables import agency_month_rates, agency_run_failures, rate_file_lines, report_file_catalog, write_rate_files


def test_rate_files_hold_plain_text_sorted_by_zip_and_time(spark, tmp_path):
    rates = spark.createDataFrame(
        [("02/2018", "85001", 12.0, 2018, 2), ("01/2019", "07001", None, 2019, 1), ("12/2018", "07001", 0.07, 2018, 12),
         ("01/2018", "85001", -0.0, 2018, 1), ("01/2018", "85001", 12345678.5, 2018, 1)],
        "month string, zipcode string, crime_rate_per_1000 double, year int, month_no int")
    path = str(tmp_path / "rates")
    write_rate_files(rates, path)
    lines = []
    for name in sorted(glob.glob(path + "/*.csv")):
        with open(name, "rb") as f:
            head, *rows, end = f.read().decode("utf-8").split("\n")
        assert head == "\ufeffMonth,Zipcode,Crime rate per 1000" and end == ""
        lines += rows
    assert lines[:2] == ["12/2018,07001,0.07", "01/2019,07001,N/A"] and lines[-1] == "02/2018,85001,12.0"
    assert sorted(lines[2:4]) == ["01/2018,85001,-0.0", "01/2018,85001,12345678.5"]
    assert sorted(r["line"] for r in rate_file_lines(spark, path).collect()) == sorted(lines)


def test_source_coverage_names_what_is_missing(spark):
    rates = spark.createDataFrame([("07001", 2018, 1, 1.5), ("07001", 2018, 2, 2.5), ("07001", 2018, 3, None), ("85001", 2019, 1, None)],
                                  "zipcode string, year int, month_no int, crime_rate_per_1000 double")
    income = spark.createDataFrame([("07001", 2018, 50000.0), ("85002", 2020, float("nan"))], "ZIP string, Year int, Income double")
    openings = spark.createDataFrame([("07001", 2018, 3), ("85003", 2021, 1)], "postal_code string, year int, business_count long")
    homes = spark.createDataFrame([("7001", 2018, 2, 9.0), ("7001", 2018, 3, 9.0), ("7001", 2018, 3, 8.0), ("85001", 2019, 5, None)],
                                  "ZIP string, Year int, Month int, ZHVI double")
    found = sorted(map(tuple, source_coverage(rates, income, openings, homes).collect()))
    assert found == [("07001", 2018, True, 2, True, True, 2, 1), ("85001", 2019, True, 0, False, False, 0, 0),
                     ("85003", 2021, False, 0, False, True, 0, 0)]


def test_partial_spells_are_as_long_as_possible(spark):
    # Made-up rates of three agencies; a and b serve 85001, c serves 85002 alone.
    months = [(2018, 11), (2018, 12), (2019, 1), (2019, 2), (2019, 3)]
    values = {"a": [1.0, None, 0.0, None, -1.0], "b": [None, 2.0, None, None, None], "c": [None, 1.0, 1.0, 1.0, 1.0]}
    rates = spark.createDataFrame([(agency, *month, rate) for agency, found in values.items() for month, rate in zip(months, found)],
                                  "report_id string, year int, month int, rate double")
    coverage = spark.createDataFrame([("a", "85001"), ("b", "85001"), ("c", "85002")], "report_id string, zip string")
    got = sorted(tuple(row) for row in partial_rate_spells(rates, coverage).collect())
    assert got == [("85001", dt.date(2018, 11, 1), dt.date(2019, 1, 1), 3, 2), ("85001", dt.date(2019, 3, 1), dt.date(2019, 3, 1), 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_report_has_rates_or_a_reason(spark, folder):
    d = data_dir(folder)
    failed = {row["report_id"]: row["reason"] for row in agency_run_failures(spark, d).collect()}
    rated = {row[0] for row in agency_month_rates(spark, d).select("report_id").distinct().collect()}
    catalog = {row["report_id"]: row["has_label"] for row in report_file_catalog(spark, d).collect()}
    assert failed.keys() | rated == catalog.keys() and not failed.keys() & rated
    assert {report for report, reason in failed.items() if reason == "no_label"} == {report for report, label in catalog.items() if not label}
