"""Physical plans: no all-pairs joins anywhere, and wide tables read only needed columns."""

import pytest

from support import data_dir
from panelforge.plans import business, file_panel, home_values, income, lookups, panel, rate_tables

QUERIES = [
    rate_tables.report_month_counts, rate_tables.agency_place_matches, rate_tables.agency_name_similarity,
    rate_tables.agency_population_by_year, rate_tables.agency_zip_coverage, rate_tables.agency_month_rates,
    rate_tables.rate_source_totals, lookups.html_zip_cells, lookups.census_area_candidates,
    income.income_long_padded, income.income_monthly_expanded, business.business_openings_study_years,
    home_values.home_values_annual_wide, panel.zip_month_training_panel, panel.panel_shape_profile,
    file_panel.zip_month_panel_from_files,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_all_pairs_joins(spark, query):
    plan = plan_text(query(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_review_scans_skip_text(spark):
    df = business.business_openings_study_years(spark, data_dir("sf0.01"))
    df._jdf.queryExecution().executedPlan()
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    review_schemas = [l for l in formatted.splitlines() if "ReadSchema" in l and "date:string" in l]
    assert review_schemas and all("text" not in l and "user_id" not in l for l in review_schemas)


def test_home_value_scan_reads_study_months_only(spark):
    df = home_values.monthly_long(spark.read.parquet(data_dir("sf0.01") + "/home_values.parquet"))
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schema = next(l for l in formatted.splitlines() if "ReadSchema" in l)
    assert "v_2018_01_31" in schema and "v_2017_12_31" not in schema and "v_2024_01_31" not in schema


def test_report_parse_decodes_each_file_once(spark):
    from panelforge.sources import reports as R
    from panelforge.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.01"))
    df = R.report_month_cells(R.parsed_reports(t.agency_reports))
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # The decode of the file content sits in one projection; the optimizer must not copy
    # it into later expressions or pushed-down filters.
    body = formatted.split("\n\n", 1)[1]
    assert body.count("StringDecode") == 1
