"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "agency_reports", "gazetteer", "estimates", "zip_directory", "agency_aliases",
    "name_fixes", "zip_overrides", "lookup_responses", "income_extracts",
    "businesses", "reviews", "home_values",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).reviews``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
