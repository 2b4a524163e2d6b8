"""General DataFrame operators on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from panelforge.operators import frames as Fr


def test_resolve_columns_by_synonym(spark):
    df = spark.createDataFrame([("1.5", "85001")], "` Crime Rate per 1000 ` string, ZipCode string")
    df = df.select(F.col("ZipCode"), F.col("` Crime Rate per 1000 `"))
    r = Fr.resolve_columns(df, {"zip": ["zipcode", "zip"], "rate": ["crime_rate_per_1000", "crime rate per 1000"],
                                "extra": ["nothing"]}, required=["zip", "rate"])
    assert r.columns == ["zip", "rate"] and r.first() == ("85001", "1.5")
    with pytest.raises(ValueError, match="columns"):
        Fr.resolve_columns(df, {"value": ["zhvi"]})
    spaced = spark.createDataFrame([("1",)], "`crime rate per1000` string")
    assert Fr.resolve_columns(spaced, {"rate": ["crimerateper1000"]}, ignore_spaces=True).columns == ["rate"]


def test_headers_ensure_and_order(spark):
    df = spark.createDataFrame([("a", "1")], "` zipcode ` string, `2019` string")
    df = Fr.normalize_headers(df, "trim")
    assert df.columns == ["zipcode", "2019"]
    df = Fr.ensure_columns(df, {"2018": "string", "2019": "string"})
    assert Fr.order_columns(df, ["ZIP", "zipcode"], ["2018", "2019"]).columns == ["zipcode", "2018", "2019"]
    assert Fr.order_columns(df, ["ZIP"], ["2018", "2019"]).columns == ["2018", "2019", "zipcode"]


def test_sum_with_presence_keeps_missing_apart_from_zero(spark):
    df = spark.createDataFrame([("a", 1.25), ("a", 0.5), ("a", None), ("b", None), ("b", None), ("c", 0.0)],
                               "k string, v double")
    got = {r["k"]: (r["total"], r["has_value"]) for r in Fr.sum_with_presence(df, ["k"], "v").collect()}
    assert got == {"a": (1.75, True), "b": (0.0, False), "c": (0.0, True)}


def test_unpivot_keeps_nulls_and_pivot_round_trips(spark):
    long = spark.createDataFrame([("z1", 2018, 1.0), ("z1", 2018, 3.0), ("z2", 2019, 5.0)],
                                 "zip string, year int, v double")
    wide = Fr.pivot_years(long, "zip", "year", "v", [2018, 2019])
    back = Fr.unpivot_periods(wide, ["zip"], ["2018", "2019"], "year", "v").collect()
    assert sorted(tuple(r) for r in back) == [("z1", "2018", 2.0), ("z1", "2019", None),
                                              ("z2", "2018", None), ("z2", "2019", 5.0)]


def test_filter_period_and_text_fill(spark):
    df = spark.createDataFrame([(2017, 1), (2018, 13), (2019, 6), (None, 6)], "year int, month int")
    assert [tuple(r) for r in Fr.filter_period(df, "year", (2018, 2023), "month").collect()] == [(2019, 6)]
    t = spark.createDataFrame([(None,), ("",), ("nan",), ("1.5",)], "v string")
    assert [r[0] for r in t.select(Fr.fill_missing_text(F.col("v"))).collect()] == ["N/A", "N/A", "N/A", "1.5"]
    assert [r[0] for r in t.select(Fr.sentinel_to_null(F.lit(" n/a "))).collect()] == [None] * 4


def test_profiles_and_zip_sets(spark):
    df = spark.createDataFrame([("a", 2018, "1"), ("a", 2018, "2"), ("b", 2019, "1")], "k string, year int, zip string")
    total = Fr.profile_counts(df, "k").first()
    assert (total["rows"], total["columns"], total["distinct_keys"]) == (3, 3, 2)
    per = {r["year"]: r["distinct_keys"] for r in Fr.profile_counts(df, "k", by="year").collect()}
    assert per == {2018: 1, 2019: 1, None: 2}
    sets = {r["k"]: r["zips"] for r in Fr.union_zip_sets(Fr.union_all([df, df]), ["k"]).collect()}
    assert sets == {"a": ["1", "2"], "b": ["1"]}


def test_preview_and_drop_missing(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), ("c", 1), ("a", 3)], "k string, v int")
    assert [tuple(r) for r in Fr.preview(df, ["k", "v"], 2).collect()] == [("a", None), ("a", 3)]
    assert sorted(tuple(r) for r in Fr.drop_missing(df, ["v"]).collect()) == [("a", 3), ("b", 2), ("c", 1)]
