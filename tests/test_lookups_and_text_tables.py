"""Typed HTML ZIPs and the published income text table, checked without SQL."""

import pytest

from support import data_dir, rows_of
from panelforge.plans import income
from panelforge.sources.responses import html_zip_cells, json_zip_codes

def responses(spark, kind, *bodies):
    """Made-up successful answers, one slug each."""
    return spark.createDataFrame([(i, kind, f"s{i}", 200, body) for i, body in enumerate(bodies)],
                                 "response_id long, kind string, lookup_key string, status int, body string")


def test_html_zips_by_mode(spark):
    pages = responses(spark, "zip_page",
                      "<td>11111</td><td>22222</td>\n<td> unique </td><td>33333</td><td>x</td>",
                      "<p>44444</p><p>P.O. Box</p><b> 55555 </b><b>Standard</b><i>666666</i><i>a 77777</i>",
                      "<td>88888\n</td><td>Standard</td>")
    assert rows_of(html_zip_cells(pages)) == [
        ("typed", "s0", "11111"), ("typed", "s1", "44444"), ("untyped", "s0", "11111"), ("untyped", "s0", "22222"),
        ("untyped", "s0", "33333"), ("untyped", "s1", "44444"), ("untyped", "s1", "55555"),
        ("untyped", "s2", "88888")]


def test_json_zips_are_strings_of_any_usable_place(spark):
    answers = responses(spark, "zip_json", '{"places": [{"post code": "85001"}, 7, {"post code": 85002}, {"post code": ""}, {"post code": " 85003"}]}',
                        '{"post code": "85004"}', '{"places": {"post code": "85005"}}', "not json", "")
    assert rows_of(json_zip_codes(answers)) == [("s0", " 85003"), ("s0", "85001")]


def test_wide_income_keeps_zips_without_a_study_year(spark):
    clean = spark.createDataFrame([("85001", 2017, 5.0), ("85002", 2018, 6.0), ("85002", 2023, 7.0)], "zipcode string, year int, median_income double")
    assert rows_of(income.income_wide(clean)) == [("85001", *[None] * 6), ("85002", 6.0, None, None, None, None, 7.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_income_wide_text_round_trip(spark, folder):
    d = data_dir(folder)
    wide = {r["zipcode"]: r for r in income.income_wide_by_year(spark, d).collect()}
    text = income.income_wide_clean(spark, d)
    assert text.columns == ["2018", "2019", "2020", "2021", "2022", "2023", "zipcode"]
    rows = text.collect()
    assert len(rows) == len(wide)
    for r in rows:
        for y in ("2018", "2019", "2020", "2021", "2022", "2023"):
            v = wide[r["zipcode"]][y]
            if v is None:
                assert r[y] == "N/A"
            else:
                assert "E" not in r[y] and "e" not in r[y] and float(r[y]) == v
