"""Round trips through files: CSV with BOM, JSON Lines, yearly extracts, report folders."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, rows_of
from panelforge.plans.business import openings_from_json_lines
from panelforge.plans.income import income_from_extract_files
from panelforge.plans.panel import write_panel_files
from panelforge.sources import reports as R
from panelforge.sources.files import header_layouts, scan_csv, scan_jsonl, write_csv
from panelforge.sources.tables import Tables


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"panelforge-{name}-"), name)


def test_csv_with_bom_and_na_round_trip(spark):
    df = spark.createDataFrame([("01234", 1.5), ("85001", None)], "zipcode string, value double")
    path = fresh("csv")
    write_csv(df, path, order_by=["zipcode"], bom=True, null_text="N/A", single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0]), "rb") as fh:
        raw = fh.read()
    assert raw.startswith(b"\xef\xbb\xbfzipcode,value\n") and b"N/A" in raw and b"\r" not in raw
    back = scan_csv(spark, path)
    assert back.columns == ["zipcode", "value"]
    assert sorted(tuple(r) for r in back.collect()) == [("01234", "1.5"), ("85001", None)]


def test_jsonl_round_trip_keeps_zip_text(spark):
    d = data_dir("sf0.01")
    b = Tables(spark, d).businesses.select("business_id", "postal_code", "stars")
    path = fresh("jsonl")
    b.write.json(path)
    back = scan_jsonl(spark, path, "business_id string, postal_code string, stars double")
    assert back.where("broken is not null").isEmpty()
    assert_same_rows(rows_of(back.select("row.*")), rows_of(b))


def test_openings_come_from_json_lines_and_broken_ones_are_listed(spark, tmp_path):
    # made-up lines; the cut, wrongly typed and empty ones are there on purpose
    businesses = ['{"business_id": "a", "postal_code": "07001", "x": [1]}', '{"business_id": "b", "postal_code": 85001}', "", "   ",
                  '{"business_id": "c", "postal_', "7", '{"business_id": "d"}']
    reviews = ['{"business_id": "a", "date": "2019-05-01 10:00:00"}', '{"business_id": "a", "date": "2018-05-01 10:00:00"',
               '{"date": "2020-01-01 00:00:00", "business_id": "b", "text": "é \\n"}', "null"]
    for name, lines in (("business 1+.json", businesses), ("review.json", reviews)):
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = str(tmp_path / "out")
    counts = openings_from_json_lines(spark, str(tmp_path / "business 1+.json"), str(tmp_path / "review.json"), out)
    assert [tuple(row) for row in counts.collect()] == [("07001", 2019, 1), ("85001", 2020, 1)]
    broken = sorted(tuple(row) for row in spark.read.parquet(f"{out}/broken_lines").collect())
    assert broken == sorted([("business 1+.json", businesses[4]), ("business 1+.json", "7"), ("review.json", reviews[1]), ("review.json", "null")])


EXTRACTS = {"S 2018 a.csv": "GEO_ID,NAME,S1903_C03_001E\nGeography,Area,Estimate\n860Z200US85001,ZCTA5 85001,\"10,000+\"\n",
            "S2019.csv": " S1903_C03_001E ,GEO_ID\n20,860Z200US85002\n-,860Z200US85003\n",
            "S2020+.csv": "GEO_ID,NAME,S1903_C03_001E\n860Z200US07001,ZCTA5 07001,30\n860Z200US07001,ZCTA5 07001,50\n"}


def write_extracts(folder, extracts):
    for name, text in extracts.items():
        (folder / name).write_text(text)


def test_income_comes_from_yearly_files_of_two_layouts(spark, tmp_path):
    write_extracts(tmp_path, EXTRACTS)
    assert sorted(map(len, header_layouts(spark, str(tmp_path)).values())) == [1, 2]
    income = income_from_extract_files(spark, str(tmp_path))
    assert sorted(tuple(row) for row in income.collect()) == [("07001", 2020, 40.0), ("85001", 2018, 10000.0), ("85002", 2019, 20.0)]


def test_an_extract_without_the_estimate_is_named(spark, tmp_path):
    write_extracts(tmp_path, EXTRACTS | {"S2021.csv": "GEO_ID,NAME\n1,2\n"})
    with pytest.raises(ValueError, match="S1903_C03_001E.*S2021.csv"):
        income_from_extract_files(spark, str(tmp_path))
    (tmp_path / "none").mkdir()
    with pytest.raises(ValueError, match="no extract"):
        income_from_extract_files(spark, str(tmp_path / "none"))


def test_panel_files_hold_na_for_what_a_source_lacks(spark, tmp_path):
    panel = spark.createDataFrame([("02/2018", "85001", 12345678.5, 1.5, 3, 250000.25, 2018, 2), ("01/2018", "85001", None, None, None, None, 2018, 1),
                                   ("12/2019", "07001", 5.0, 0.0, None, 7.0, 2019, 12)],
                                  "`month/year` string, zip string, median_income double, crime_rate_per_1000 double, business_count long, ZHVI double, year int, month int")
    write_panel_files(panel.coalesce(1), str(tmp_path / "panel"))
    texts = [open(name, encoding="utf-8").read() for name in sorted(glob.glob(str(tmp_path / "panel" / "*.csv")))]
    header = "\ufeffmonth/year,zip,median_income,crime_rate_per_1000,business_count,ZHVI\n"
    assert all(text.startswith(header) for text in texts)
    assert "".join(text.removeprefix(header) for text in texts).splitlines() == [
        "12/2019,07001,5.0,0.0,N/A,7.0", "01/2018,85001,N/A,,N/A,N/A", "02/2018,85001,12345678.5,1.5,3,250000.25"]


def test_report_folder_reads_like_the_table(spark):
    d = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="panelforge-reports-")
    rows = pq.read_table(os.path.join(d, "agency_reports.parquet")).to_pylist()
    for r in rows:
        name = f"{r['report_id']}_{os.path.basename(r['path'])}"
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(r["content"])
    scanned = R.scan_report_files(spark, folder, kind="police", state="00")
    docs = R.report_documents(scanned).select(
        F.regexp_extract("path", r"/([0-9]+)_[^/]*$", 1).cast("bigint").alias("report_id"), "lines")
    want = R.report_documents(Tables(spark, d).agency_reports).select("report_id", "lines")
    assert_same_rows(rows_of(docs), rows_of(want))
