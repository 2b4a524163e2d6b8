"""panelforge: build a ZIP-by-month panel of offence rates, income, business
openings and home values with Spark, and compare regression models on it.

Subpackages:

* ``functions`` - column expressions (text normalisation, ZIP and number parsing, rates).
* ``sources``   - readers for the raw inputs: report files, stored lookup responses,
                  survey extracts, CSV/JSON files, and CSV writers.
* ``operators`` - reusable DataFrame operators (reshaping, aggregation, joins, name matching).
* ``plans``     - the end-to-end jobs, one function per published table.
* ``streaming`` - incremental versions of the report ingest and business openings jobs.
"""

STUDY_YEARS = (2018, 2023)
