"""From report files to ZIP rates over a tiny made-up data folder, with rates worked out by hand."""

import datetime as dt

import pytest

from panelforge.plans import rate_tables

MONTHS = "January,February,March,April,May,June,July,August,September,October,November,December"
STAMP = dt.datetime(2024, 1, 1)


def report(label, counts):
    """A made-up export with the same count in every month of a year."""
    rows = "".join(f'"{year}","0",' + ",".join([f'"{n}"'] * 12) + "\n" for year, n in counts.items())
    return bytearray(f'"Jurisdiction by Geography: {label}"\n"Year","Total",{MONTHS}\n{rows}'.encode("latin-1"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "agency_reports": ("report_id long, path string, kind string, state string, content binary, modified_at timestamp", [
            (1, "reports/77/police/a.csv", "police", "77", report("Elmton PD", {2018: 5, 2019: 0}), STAMP),
            (2, "reports/77/sheriff/b.csv", "sheriff", "77", report("Oak County Sheriff's Office", {2018: 30}), STAMP)]),
        "gazetteer": ("entry_id long, kind string, vintage int, ordinal int, name string, state string, code string", [
            (1, "place", 2023, 0, "Elmton city, Somestate", "77", "7700001"), (2, "county", 2023, 0, "Oak County, Somestate", "77", "77001")]),
        "estimates": ("estimate_id long, kind string, code string, year int, source string, population long", [
            (10 * i + y, kind, code, 2018 + y, "decennial" if y == 2 else "acs5", people)
            for i, (kind, code, people) in enumerate([("place", "7700001", 2000), ("county", "77001", 10000)]) for y in range(6)]),
        "zip_directory": ("entry_id long, kind string, state string, slug string, provider string, zip string", [
            (1, "place", "77", "elmton", "pages", "77001"), (2, "county", "77", "oak-county", "json", "77001"),
            (3, "county", "77", "oak-county", "pages", "77002")]),
        "agency_aliases": ("label string, state string, component string", []),
        "name_fixes": ("fix_id long, kind string, state string, ordinal int, typo string, correction string", []),
        "zip_overrides": ("component string, state string, zip string", []),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_rates_by_hand(spark, folder):
    """5 offences for 2000 people are 2.5 per 1000, and 30 for 10000 are 3; a shared ZIP gets both."""
    rows = rate_tables.combined_zip_month_rates(spark, folder).collect()
    january = {(row["month"], row["zipcode"]): row["crime_rate_per_1000"] for row in rows if row["month"] in ("01/2018", "01/2019")}
    assert january[("01/2018", "77001")] == pytest.approx(5.5) and january[("01/2018", "77002")] == pytest.approx(3.0)
    assert january[("01/2019", "77001")] == 0
    assert january.get(("01/2019", "77002")) is None
