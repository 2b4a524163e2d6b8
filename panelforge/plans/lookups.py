"""Published tables parsed from stored lookup responses, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources import responses as R
from panelforge.sources.tables import Tables


def html_zip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ZIPs of stored ZIP lookup pages, untyped and typed."""
    return R.html_zip_cells(Tables(spark, data_dir).lookup_responses)


def json_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postal codes of stored JSON ZIP lookups."""
    return R.json_zip_codes(Tables(spark, data_dir).lookup_responses)


def census_area_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered (name, state, code) candidates of stored area lists."""
    return R.census_area_candidates(Tables(spark, data_dir).lookup_responses)


def census_population_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One integer population per source, year and area code."""
    return R.census_population_values(Tables(spark, data_dir).lookup_responses)
