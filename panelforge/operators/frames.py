"""General DataFrame operators for tables whose layout varies between sources.

Published files name the same column in different ways (``zipcode``, ``ZIP``,
``RegionName``), carry periods as column names (years, month ends), and mark missing
values as text. These operators resolve names from ``df.columns``, reshape between
wide and long, and aggregate; each is a plain DataFrame-to-DataFrame function.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_headers(df: DataFrame, mode: str = "trim") -> DataFrame:
    """Rewrite column names: 'trim', 'lower' (trim and lower-case) or 'underscore'
    (spaces to underscores)."""
    def fix(c: str) -> str:
        if mode == "trim":
            return c.strip()
        if mode == "lower":
            return c.strip().lower()
        if mode == "underscore":
            return c.replace(" ", "_")
        raise ValueError(mode)
    return df.toDF(*[fix(c) for c in df.columns])


def find_column(columns: list[str], names: list[str], ignore_spaces: bool = False) -> str | None:
    """The first of ``names`` (trimmed, any case) present among ``columns``."""
    def key(s: str) -> str:
        s = s.strip().lower()
        return re.sub(r"\s+", "", s) if ignore_spaces else s
    present = {}
    for c in columns:
        present.setdefault(key(c), c)
    for n in names:
        if key(n) in present:
            return present[key(n)]
    return None


def resolve_columns(df: DataFrame, synonyms: dict[str, list[str]], required: list[str] | None = None,
                    ignore_spaces: bool = False) -> DataFrame:
    """Select each canonical column from its first present synonym; optional ones that
    are absent are left out. A missing required column raises, listing the columns present."""
    required = list(synonyms) if required is None else required
    cols = []
    for canonical, names in synonyms.items():
        found = find_column(df.columns, names, ignore_spaces)
        if found is None:
            if canonical in required:
                raise ValueError(f"no column for {canonical!r} (tried {names}); columns: {df.columns}")
            continue
        cols.append(q(found).alias(canonical))
    return df.select(*cols)


def ensure_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add every absent column of ``columns`` (name -> type) as all-null."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def order_columns(df: DataFrame, preferred: list[str], periods: list[str]) -> DataFrame:
    """Preferred columns that exist (exact names), then the periods, then the rest."""
    first = [c for c in preferred if c in df.columns]
    mid = [c for c in periods if c in df.columns and c not in first]
    rest = [c for c in df.columns if c not in first and c not in mid]
    return df.select(*[q(c) for c in first + mid + rest])


def filter_period(df: DataFrame, year: str = "year", years: tuple[int, int] = (2018, 2023),
                  month: str | None = None) -> DataFrame:
    """Rows whose year lies in the inclusive range (and month in 1-12); nulls fail."""
    cond = q(year).between(*years)
    if month:
        cond = cond & q(month).between(1, 12)
    return df.where(F.coalesce(cond, F.lit(False)))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def sentinel_to_null(c: Column, sentinel: str = "N/A") -> Column:
    """The text, or null where it is the sentinel (ignoring case and padding)."""
    return F.when(F.upper(F.trim(c)) != sentinel.upper(), c)


def fill_missing_text(c: Column, text: str = "N/A") -> Column:
    """A value as text, with ``text`` for null, blank and 'nan'."""
    s = c.cast("string")
    return F.when(s.isNull() | (F.trim(s) == "") | (F.lower(F.trim(s)) == "nan"), F.lit(text)).otherwise(s)


def unpivot_periods(df: DataFrame, keys: list[str], periods: list[str], name: str, value: str) -> DataFrame:
    """Period columns to rows (keys, name, value); missing cells are kept as nulls."""
    return df.unpivot([q(k) for k in keys], [q(p) for p in periods], name, value)


def pivot_years(df: DataFrame, key: str, year: str, value: str, years: list[int]) -> DataFrame:
    """One row per key and one column per year (mean of the values of that key-year)."""
    w = df.groupBy(key).pivot(year, years).agg(F.avg(value))
    return w.select(key, *[q(str(y)).cast("double").alias(str(y)) for y in years])


def dedupe_by_mean(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Duplicate keys collapsed to the mean of their non-null values."""
    return df.groupBy(*keys).agg(F.avg(value).alias(value))


def sum_with_presence(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, total, has_value): sum of the non-null values (0.0 if none) and whether any exist."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
                                 (F.count(value) > 0).alias("has_value"))


def profile_counts(df: DataFrame, key: str, by: str | None = None) -> DataFrame:
    """Rows, column count and exact distinct keys; per ``by`` value plus a total row
    (``by`` null) when given."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"),
            F.count_distinct(key).alias("distinct_keys")]
    return df.rollup(by).agg(*aggs) if by else df.agg(*aggs)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a sample)."""
    return df.orderBy(*order_by).limit(n)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Tables appended by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_zip_sets(df: DataFrame, key: list[str], zip_col: str = "zip") -> DataFrame:
    """(key, zips): the sorted distinct ZIPs of each key, from any number of sources."""
    return df.select(*key, zip_col).distinct().groupBy(*key) \
             .agg(F.sort_array(F.collect_list(zip_col)).alias("zips"))


def sort_panel(df: DataFrame, zip_col: str, year: str, month: str | None = None) -> DataFrame:
    """Ascending by ZIP, then by time (not by 'MM/YYYY' text); unknown periods last."""
    order = [F.asc_nulls_last(zip_col), F.asc_nulls_last(year)]
    if month:
        order.append(F.asc_nulls_last(month))
    return df.orderBy(*order)
