"""The training panel is the combined rate table left-joined with the other sources."""

import pytest

from support import assert_same_rows, data_dir, norm_rows, rows_of
from panelforge.plans import business, home_values, income, panel, rate_tables


def rint(x, places):
    return round(x * 10 ** places) / 10 ** places


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_is_rates_joined_with_sources(spark, folder):
    d = data_dir(folder)
    rates = rate_tables.combined_zip_month_rates(spark, d).collect()
    inc = {(r["ZIP"], r["Year"]): r["Income"] for r in income.income_long_padded(spark, d).collect()}
    biz = {(r["postal_code"], r["year"]): r["business_count"]
           for r in business.business_openings_study_years(spark, d).collect()}
    hv = {}
    for r in home_values.home_values_monthly_long(spark, d).collect():
        hv.setdefault((r["ZIP"], r["Year"], r["Month"]), []).append(r["ZHVI"])
    want = []
    for r in rates:
        m, y = (int(p) for p in r["month"].split("/"))
        z = r["zipcode"]
        vals = [v for v in hv.get((z, y, m), []) if v is not None]
        zhvi = rint(sum(vals) / len(vals), 2) if vals else None
        want.append((r["month"], z, inc.get((z, y)), r["crime_rate_per_1000"], biz.get((z, y)), zhvi))
    got = rows_of(panel.zip_month_training_panel(spark, d))
    assert_same_rows(got, norm_rows(want))

    shape = {r["year"]: (r["rows"], r["columns"], r["distinct_zips"])
             for r in panel.panel_shape_profile(spark, d).collect()}
    years = {}
    for month, z, *_ in want:
        years.setdefault(int(month.split("/")[1]), []).append(z)
    assert shape[None] == (len(want), 6, len({w[1] for w in want}))
    for y, zs in years.items():
        assert shape[y] == (len(zs), 6, len(set(zs)))



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_from_published_files_equals_table_panel(spark, folder):
    from panelforge.plans import file_panel
    d = data_dir(folder)
    assert_same_rows(rows_of(file_panel.zip_month_panel_from_files(spark, d)),
                     rows_of(panel.zip_month_training_panel(spark, d)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_combined_rates_from_files_equal_table_version(spark, folder):
    from panelforge.plans import file_panel
    d = data_dir(folder)
    assert_same_rows(rows_of(file_panel.combined_zip_month_rates_from_files(spark, d)),
                     rows_of(rate_tables.combined_zip_month_rates(spark, d)))


def test_combine_sources_keeps_missing_apart_from_zero(spark):
    from panelforge.plans import file_panel
    schema = "zip string, year int, month int, total double, has_value boolean"
    a = spark.createDataFrame([("1", 2019, 1, 1.75, True), ("2", 2019, 1, 0.0, False), ("4", 2019, 1, 0.0, False)],
                              schema)
    b = spark.createDataFrame([("1", 2019, 1, 0.0, False), ("3", 2019, 1, 0.0, True), ("4", 2019, 1, 0.0, False)],
                              schema)
    got = {r["zip"]: r["crime_rate_per_1000"] for r in file_panel.combine_sources(a, b).collect()}
    assert got == {"1": 1.75, "2": None, "3": 0.0, "4": None}
