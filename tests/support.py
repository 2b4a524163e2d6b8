"""Shared helpers of the tests: data folders, DuckDB views and row comparison."""

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("agency_reports", "gazetteer", "estimates", "zip_directory", "agency_aliases", "name_fixes",
          "zip_overrides", "lookup_responses", "income_extracts", "businesses", "reviews", "home_values")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got: list[tuple], want: list[tuple]):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def norm_rows(rows) -> list[tuple]:
    """Plain Python rows, normalised and sorted like ``rows_of``."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
