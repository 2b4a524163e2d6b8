"""Every query that SQL can state exactly, compared with its DuckDB statement on the
small and the odd (nulls, repeats, duplicate keys) copies of the tables."""

import os

import pytest

from support import assert_same_rows, data_dir, duck, rows_of, sql_rows
from panelforge.plans import agencies, business, home_values, income, lookups, rate_tables
from panelforge.sources import responses

CASES = [
    ("area_population_choice", rate_tables.area_population_choice, agencies.AREA_POPULATION_CHOICE_SQL),
    ("gazetteer_base_names", rate_tables.gazetteer_base_names, agencies.GAZETTEER_BASE_NAMES_SQL),
    ("income_by_zip_year", income.income_by_zip_year_table, income.INCOME_BY_ZIP_YEAR_SQL),
    ("income_file_zip_rule", income.income_file_zip_rule, income.INCOME_FILE_ZIP_RULE_SQL),
    ("income_wide_by_year", income.income_wide_by_year, income.INCOME_WIDE_BY_YEAR_SQL),
    ("income_long_padded", income.income_long_padded, income.INCOME_LONG_PADDED_SQL),
    ("income_monthly_expanded", income.income_monthly_expanded, income.INCOME_MONTHLY_EXPANDED_SQL),
    ("income_profile_by_year", income.income_profile_by_year, income.INCOME_PROFILE_BY_YEAR_SQL),
    ("business_valid_zips", business.business_valid_zips, business.BUSINESS_VALID_ZIPS_SQL),
    ("business_zip_extraction", business.business_zip_extraction, business.BUSINESS_ZIP_EXTRACTION_SQL),
    ("first_review_per_business", business.first_review_per_business, business.FIRST_REVIEW_PER_BUSINESS_SQL),
    ("business_openings_by_zip_year", business.business_openings_by_zip_year,
     business.BUSINESS_OPENINGS_BY_ZIP_YEAR_SQL),
    ("business_openings_study_years", business.business_openings_study_years,
     business.BUSINESS_OPENINGS_STUDY_YEARS_SQL),
    ("home_values_monthly_long", home_values.home_values_monthly_long, home_values.HOME_VALUES_MONTHLY_LONG_SQL),
    ("home_values_annual_long", home_values.home_values_annual_long, home_values.HOME_VALUES_ANNUAL_LONG_SQL),
    ("home_values_annual_wide", home_values.home_values_annual_wide, home_values.HOME_VALUES_ANNUAL_WIDE_SQL),
    ("json_zip_codes", lookups.json_zip_codes, responses.JSON_ZIP_CODES_SQL),
    ("census_area_candidates", lookups.census_area_candidates, responses.CENSUS_AREA_CANDIDATES_SQL),
    ("census_population_values", lookups.census_population_values, responses.CENSUS_POPULATION_VALUES_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, query, sql):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(rows_of(query(spark, d)), sql_rows(duck(d), sql))
