"""Report parsing on made-up export files covering each header and year-column rule."""

from pyspark.sql import functions as F

from panelforge.sources import reports as R

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
MONTH_HEADER = ",".join(f'"{m}"' for m in MONTHS)


def parse(spark, files):
    rows = [(i, f"reports/00/police/f{i}.csv", "police", "00", bytearray(text.encode("latin-1")))
            for i, text in enumerate(files)]
    df = spark.createDataFrame(rows, "report_id bigint, path string, kind string, state string, content binary")
    layout = R.with_parse_checks(R.report_layout(R.report_documents(df)))
    info = {r["report_id"]: (r["label"], r["header_tier"], r["header_line"], r["year_column"], r["reason"])
            for r in layout.collect()}
    cells = {}
    for r in R.report_month_cells(layout).collect():
        cells.setdefault(r["report_id"], []).append((r["year"], r["month"], r["offences"]))
    return info, {k: sorted(v) for k, v in cells.items()}


def test_each_layout_rule(spark):
    # Made-up report exports for the test.
    files = [
        # 0: tier 1 with 'Summary Date' filler, CRLF line ends, thousands commas, blanks, negatives
        '"Title"\r\n"Jurisdiction by Geography: Cañon City PD"\r\n'
        f'"Summary Month","All Summary Months",{MONTH_HEADER},\r\n"Summary Date"\r\n'
        '"2018","1,300","1,204","","-1","0","5","6","7","8","9","10","11","12"\r\n'
        '"2017","9","1","1","1","1","1","1","1","1","1","1","1","1"\r\n',
        # 1: tier 2 (all month names, no 'year' word), year column found by its values
        'jurisdiction: Elm PD\n'
        f'"Label","Total",{MONTH_HEADER}\n'
        '"2019","3","1","2","","","","","","","","","",""\n"2020","1","1"\n',
        # 2: tier 3 ('Reporting year'; December abbreviated, so not every month name is
        # present), digit-free name containing 'year'; the 'Dec' column is not a month
        '"Jurisdiction: Oak PD"\n"Reporting year","Total",' + MONTH_HEADER.replace('"December"', '"Dec"') + '\n'
        '"2021","2","2","","","","","","","","","","","9"\n',
        # 3: header but no year column (no column of four-digit values)
        '"Jurisdiction by Geography: Pine PD"\n' + f'"Name","Total",{MONTH_HEADER}\n"x","1","1"\n',
        # 4: no header line at all
        '"Jurisdiction by Geography: Ash PD"\n"2018","1","1"\n',
        # 5: counts only outside the study years
        '"Jurisdiction by Geography: Yew PD"\n'
        f'"Year","Total",{MONTH_HEADER}\n"2024","1","1","","","","","","","","","","",""\n',
        # 6: empty file
        '',
        # 7: geography label wins over a plain one that comes first
        '"Jurisdiction: Plain PD"\n"Jurisdiction by Geography: Geo PD"\n'
        f'"Year","Total",{MONTH_HEADER}\n"2023","1","","","","","","","","","","","","7"\n',
    ]
    info, cells = parse(spark, files)
    assert info[0] == ("Cañon City PD", 1, 3, "Summary Month", None)
    assert cells[0] == [(2018, 1, 1204), (2018, 3, -1), (2018, 4, 0)] + [(2018, m, m) for m in range(5, 13)]
    assert info[1] == ("Elm PD", 2, 2, "Label", None)
    assert cells[1] == [(2019, 1, 1), (2019, 2, 2), (2020, 1, 1)]
    assert info[2] == ("Oak PD", 3, 2, "Reporting year", None)
    assert cells[2] == [(2021, 1, 2)]
    assert info[3] == ("Pine PD", 2, 2, None, "no_year_column")
    assert info[4] == ("Ash PD", None, None, None, "no_header")
    assert info[5] == ("Yew PD", 2, 2, "Year", "no_counts")
    assert info[6] == (None, None, None, None, "no_label")
    assert info[7][0] == "Geo PD" and cells[7] == [(2023, 12, 7)]
    assert set(cells) == {0, 1, 2, 7}


def test_non_csv_files_are_ignored(spark):
    df = spark.createDataFrame(
        [(1, "reports/00/police/a.CSV", "police", "00", bytearray(b"x")),
         (2, "reports/00/police/readme.txt", "police", "00", bytearray(b"x")),
         (3, "reports/00/police/b.csv.bak", "police", "00", bytearray(b"x"))],
        "report_id bigint, path string, kind string, state string, content binary")
    assert [r[0] for r in R.report_documents(df).select("report_id").collect()] == [1]
    assert R.report_documents(df).select(F.size("lines")).first()[0] == 1


def test_long_fields_odd_bytes_and_repeated_years(spark):
    # Made-up report exports for the test.
    files = [
        f'"Jurisdiction: Elm\x85 PD"\n"Year","Total",{MONTH_HEADER}\n"2019","{"9" * 300_000}","1"\n"2019","1","5","6"\n"2020","1","2"\n',
        f'"All Summary Months"\n"x"\n"Jurisdiction: Oak PD"\n"Year","Total",{MONTH_HEADER}\n"2019","1","3"\n',
        f'"summary month"\n"Jurisdiction: Fir PD"\n"Year","Total",{MONTH_HEADER}\n"2019","1","4"\n',
    ]
    info, cells = parse(spark, files)
    assert info[0] == ("Elm\x85 PD", 2, 2, "Year", None)
    assert cells[0] == [(2019, 1, 1), (2020, 1, 2)]  # the first row of a year counts
    assert info[1][1:3] == (1, 1)  # any line with 'Summary Month' is a header
    assert info[2][1:3] == (2, 3) and cells[2] == [(2019, 1, 4)]
