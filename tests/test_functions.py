"""Column functions and the tiered matcher on small hand-made rows, odd values included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from panelforge.functions import text as T
from panelforge.functions import values as V
from panelforge.operators.matching import containment_pairs, jaccard_pairs, tiered_match
from panelforge.plans.business import business_turnover, first_reviews
from panelforge.sources.reports import csv_fields


def apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = apply(spark, T.normalize_text, ["Cañón (St. Mary),  AZ", "ﬁre  Dept.", "O'Neil-Town", None])
    assert got == ["canon st mary az", "fire dept", "o'neil-town", None]


def test_city_and_county_cores(spark):
    city = lambda c: T.city_name_core(T.normalize_text(c))
    assert apply(spark, city, ["Town of Alder PD", "Birch City PD", "Cedar Police Department", "PD"]) == \
        ["alder", "birch", "cedar", ""]
    fixes = F.array(F.struct(F.lit("sherrif").alias("typo"), F.lit("sheriff").alias("correction")))
    county = lambda c: T.county_label(T.county_name_core(T.apply_substring_fixes(T.normalize_text(c), fixes)))
    assert apply(spark, county, ["Cedar County Sherrif Office", "Cedar Co SO", "Cedar CoSO", "Sheriff's Office"]) == \
        ["cedar county", "cedar county", "cedar county", ""]


def test_base_names(spark):
    df = spark.createDataFrame([("Birch City city, Somestate", "place"), ("South Elm CDP, X", "place"),
                                ("Cedar County, X", "county"), ("Town town, X", "place")], "name string, kind string")
    got = [r[0] for r in df.select(T.base_area_name(F.col("name"), F.col("kind"))).collect()]
    assert got == ["birch", "south elm", "cedar", ""]


def test_token_jaccard(spark):
    df = spark.createDataFrame([("a b c d", "e d c b a"), ("a  a b", "b a"), ("", "a"), ("x", "y")], "a string, b string")
    got = [r[0] for r in df.select(T.token_jaccard(F.col("a"), F.col("b"))).collect()]
    assert got == [0.8, 1.0, 0.0, 0.0]


def test_slugs_and_variants(spark):
    assert apply(spark, T.slugify, [" St. Mary ", "elm--grove", "Ma-Gar city"]) == ["st-mary", "elm-grove", "ma-gar-city"]
    assert apply(spark, T.name_variants, ["elm grove", "Oak City", "ma-gar", "birch"]) == [
        ["elm grove", "elm grove city", "elm grove town", "elm-grove"],
        ["Oak City", "Oak-City"],
        ["ma-gar", "ma-gar city", "ma-gar town", "ma gar"],
        ["birch", "birch city", "birch town"]]


def test_zip_rules(spark):
    raw = ["85001-1234", "7740", "123456", " 85001 ", "\t01234\n", "", None, "A1234"]
    assert apply(spark, V.extract_zip, raw) == ["85001", None, "12345", "85001", "01234", None, None, None]
    assert apply(spark, V.strict_zip, raw) == [None, None, None, "85001", "01234", None, None, None]
    assert apply(spark, V.pad_zip, ["1234", "123456", "85001", None]) == ["01234", "123456", "85001", None]


def test_number_parsing(spark):
    income = lambda c: V.parse_decimal(c, ",+")
    assert apply(spark, income, ["250,000+", "2,500-", "-", "N", "1d", "nan", " 61234 ", None, "58,491.5"]) == \
        [250000.0, None, None, None, None, None, 61234.0, None, 58491.5]
    assert apply(spark, V.parse_integer, ["1,426", "-1", "", "3.5", None, " 0 "]) == [1426, -1, None, None, None, 0]
    assert apply(spark, V.year_in_name, ["survey_2019_x_2020.csv", "none.csv"]) == [2019, None]


def test_rounding_and_rates(spark):
    # NumPy rounding: 2.675 * 100 is exactly 267.5 in binary and goes to the even 268.
    # 0.135 * 100 is 13.500000000000002, above the tie.
    assert apply(spark, lambda c: V.round_half_even(c, 2), [2.675, 0.125, 0.135, -1.005], "double") == \
        [2.68, 0.12, 0.14, -1.0]
    df = spark.createDataFrame([(5, 0), (None, 100), (-2, 1000), (1, 3)], "c bigint, p bigint")
    got = [r[0] for r in df.select(V.rate_per_1000(F.col("c"), F.col("p"))).collect()]
    assert got == [None, None, -2.0, 333.33]


def test_months_and_dates(spark):
    df = spark.createDataFrame([(2019, 3), (None, 3), (2020, 12)], "y int, m int")
    assert [r[0] for r in df.select(V.format_month_year(F.col("y"), F.col("m"))).collect()] == ["03/2019", None, "12/2020"]
    got = apply(spark, V.parse_month_year, [" 3 / 2019 ", "13/2019", "03/19", None])
    assert [tuple(g) if g else None for g in got] == [(2019, 3), None, None, None]
    got = apply(spark, V.parse_review_time, ["2019-02-28 10:00:00", "2019/02/03 10:00:00", "2019-02-30 10:00:00",
                                             "2019-02/03 10:00:00", "", "garbage"])
    assert got == [dt.datetime(2019, 2, 28, 10), dt.datetime(2019, 2, 3, 10), None, None, None, None]


def test_csv_fields(spark):
    got = apply(spark, csv_fields, ['"a, b","1,234",,""', '"x ""q""",plain', '"2018","",', ""])
    assert got == [["a, b", "1,234", "", ""], ['x "q"', "plain"], ["2018", "", ""], [""]]


def test_first_review_is_the_smallest_text_if_that_is_a_date(spark):
    # Made-up reviews: a line break after a date makes it no date.
    rows = [("a", "2019-01-02 03:04:05"), ("a", "2019-01-02 03:04:05\n"), ("b", "2018-05-06 07:08:09\n"), ("b", "2019-01-01 00:00:00"),
            ("c", ""), ("c", "2019-01-01 00:00:00"), ("d", "2020/02/29 00:00:00")]
    got = {r["business_id"]: r["first_review"] for r in first_reviews(spark.createDataFrame(rows, "business_id string, date string")).collect()}
    assert got == {"a": dt.datetime(2019, 1, 2, 3, 4, 5), "d": dt.datetime(2020, 2, 29)}


def test_tiered_match_rules(spark):
    labels = spark.createDataFrame(
        [(1, "s", "k", "elm"), (2, "s", "k", "oak grove"), (3, "s", "k", "a b c d"), (4, "s", "k", ""),
         (5, "s", "k", "pine"), (6, "t", "k", "elm")],
        "rid int, state string, kind string, label string")
    cands = spark.createDataFrame(
        [("s", "k", "elm", 5, 0, "E5"), ("s", "k", "elm", 2, 0, "E2"), ("s", "k", "south elm", 1, 0, "SE"),
         ("s", "k", "grove", 3, 0, "G"), ("s", "k", "e d c b a", 4, 0, "J"), ("s", "k", "pine", 1, 1, "P22"),
         ("s", "k", "pines", 0, 0, "P23")],
        "state string, kind string, base string, rank int, vintage_rank int, code string")
    got = {r["rid"]: (r["code"], r["tier"]) for r in tiered_match(labels, cands, ["state", "kind"]).collect()}
    # equal beats contained; lowest rank wins a tie; contained beats fuzzy; empty and other-state
    # labels never match; the preferred vintage wins even at a weaker tier.
    assert got == {1: ("E2", 1), 2: ("G", 2), 3: ("J", 3), 5: ("P23", 2)}


def test_matching_finds_the_pairs_that_comparing_all_names_finds(spark):
    rnd = random.Random(3)
    name = lambda: " ".join(rnd.choice(["lake", "elm", "oak", "st", "new", "a", "grove"]) for _ in range(rnd.randint(1, 6)))
    labels = sorted({name() for _ in range(40)} | {("lake " * 600).strip() + " elm grove"})
    bases = sorted({name() for _ in range(40)})
    tables = [spark.createDataFrame([("s", text) for text in texts], f"state string, {column} string")
              for texts, column in ((labels, "label"), (bases, "base"))]
    share = lambda a, b: len(set(a.split()) & set(b.split())) / len(set(a.split()) | set(b.split()))
    found = {(row["label"], row["base"]) for row in containment_pairs(*tables, ["state"]).collect()}
    assert found == {(a, b) for a in labels for b in bases if a in b or b in a}
    for least in (0.5, 0.8):
        found = {(row["label"], row["base"]) for row in jaccard_pairs(*tables, ["state"], least).collect()}
        assert found == {(a, b) for a in labels for b in bases if share(a, b) >= least}


def test_turnover_counts_businesses_by_their_lives(spark):
    businesses = spark.createDataFrame([("a", "85001", 1), ("b", "85001", 0), ("c", "85001", 0), ("d", "85001", 0), ("e", "x", 1)],
                                       "business_id string, postal_code string, is_open int")
    dates = {"a": ["2015-01-01 00:00:00", "2019-01-01 00:00:00"], "b": ["2018-01-01 00:00:00", "2020/01/01 00:00:00", "x"],
             "c": ["2010-01-01 00:00:00", "2017-12-31 00:00:00"], "d": ["2023-01-01 00:00:00", "2024-06-01 00:00:00"],
             "e": ["2018-01-01 00:00:00"], "f": ["2018-01-01 00:00:00"]}
    reviews = spark.createDataFrame([(b, d) for b, ds in dates.items() for d in ds * 2], "business_id string, date string")
    assert [tuple(row) for row in business_turnover(businesses, reviews).orderBy("year").collect()] == [
        ("85001", 2018, 1, 0, 2), ("85001", 2019, 0, 0, 2), ("85001", 2020, 0, 1, 2),
        ("85001", 2021, 0, 0, 1), ("85001", 2022, 0, 0, 1), ("85001", 2023, 1, 0, 2)]


def test_earliest_date_text_is_byte_order_minimum(spark):
    from panelforge.plans.business import earliest_date_text
    rows = [("a", "2019-05-01 10:00:00"), ("a", "2019/05/01 10:00:00"), ("a", "2019-05-01 09:59:59"),
            ("b", "2019/01/01 00:00:00"), ("b", "2019-12-31 23:59:59"), ("c", ""), ("c", "2018-01-01 00:00:00"),
            ("d", "garbage"), ("d", "2020-01-01 00:00:00"), ("e", "2019-5-1"), ("e", "2019-05-01 00:00:00"),
            ("f", "0999-01-01 00:00:00"), ("f", "2001-01-01 00:00:00"), ("g", None), ("g", "2021/02/30 00:00:00")]
    df = spark.createDataFrame(rows, "business_id string, date string")
    got = {r["business_id"]: r["d"] for r in earliest_date_text(df).collect()}
    want = {}
    for b, d in rows:
        if d is not None and (b not in want or d.encode() < want[b].encode()):
            want[b] = d
    assert got == want
