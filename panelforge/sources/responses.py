"""Stored answers of the area-list, population and ZIP lookup services.

Each stored response is one row (kind, lookup_key, status, body, fetched_at). The
parsers below are column expressions over the body, so a table of millions of
responses parses in one narrow stage; only the "latest fetch per key" rule needs a
grouped aggregate, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.values import parse_integer

ELEMENT_TEXT = r">([^<>]*)<"
ZIP_TYPES = ("standard", "unique", "p.o. box")
TABLE_SCHEMA = "array<array<string>>"


def latest_by_key(responses: DataFrame, keys: list[str]) -> DataFrame:
    """One response per key: the one fetched last (ties broken by response_id)."""
    cols = [c for c in responses.columns if c not in keys]
    best = responses.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("r"))
    return best.select(*keys, "r.*")


def untyped_zips(texts: Column) -> Column:
    """Element texts of exactly five digits, white space around them aside."""
    return F.filter(F.transform(texts, lambda t: F.regexp_replace(t, r"^\s+|\s+$", "")), lambda t: t.rlike("^[0-9]{5}$"))


def typed_zips(texts: Column) -> Column:
    """Element texts of exactly five digits that a ZIP type follows. Once such a text is met,
    reading goes on to the next type, so other ZIPs before that type are not taken."""
    def read(state: Column, text: Column) -> Column:
        is_type = F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")).isin(*ZIP_TYPES)
        return (F.when(state["open"].isNull() & text.rlike(r"^[0-9]{5}\z"), F.struct(state["zips"].alias("zips"), text.alias("open")))
                .when(state["open"].isNotNull() & is_type,
                      F.struct(F.array_append(state["zips"], state["open"]).alias("zips"), none.alias("open")))
                .otherwise(state))

    none = F.lit(None).cast("string")
    start = F.struct(F.array().cast("array<string>").alias("zips"), none.alias("open"))
    return F.aggregate(texts, start, read, lambda state: state["zips"])


def html_zip_cells(responses: DataFrame) -> DataFrame:
    """(mode, slug, zip) from successful 'zip_page' responses, both modes."""
    pages = responses.where((F.col("kind") == "zip_page") & (F.col("status") == 200)) \
                     .select(F.col("lookup_key").alias("slug"), F.regexp_extract_all("body", F.lit(ELEMENT_TEXT), 1).alias("texts"))
    modes = F.array(
        F.struct(F.lit("untyped").alias("mode"), untyped_zips(F.col("texts")).alias("zips")),
        F.struct(F.lit("typed").alias("mode"), typed_zips(F.col("texts")).alias("zips")))
    per_mode = pages.select("slug", F.explode(modes).alias("m"))
    return per_mode.select("m.mode", "slug", F.explode("m.zips").alias("zip")).distinct()


def json_zip_codes(responses: DataFrame) -> DataFrame:
    """(slug, zip): distinct non-empty 'post code' strings of the 'places' list of
    successful 'zip_json' responses. Bodies of any other shape give nothing."""
    ok = responses.where((F.col("kind") == "zip_json") & (F.col("status") == 200))
    places = F.try_variant_get(F.try_parse_json("body"), "$.places", "array<variant>")
    codes = (ok.select(F.col("lookup_key").alias("slug"), F.explode(places).alias("place"))
             .select("slug", F.try_variant_get("place", "$['post code']", "variant").alias("code")))
    text = codes.where(F.schema_of_variant("code") == "STRING").select("slug", F.try_variant_get("code", "$", "string").alias("zip"))
    return text.where("zip != ''").distinct()


def _table_rows(body: Column) -> Column:
    return F.from_json(body, TABLE_SCHEMA, {"mode": "PERMISSIVE"})


def census_area_candidates(responses: DataFrame) -> DataFrame:
    """(lookup_key, kind, ordinal, name, state, code) from the latest successful
    area-list response of each key; ordinal 0 is the first row after the header."""
    ok = responses.where(F.col("kind").isin("place_list", "county_list") & (F.col("status") == 200))
    latest = latest_by_key(ok, ["kind", "lookup_key"])
    rows = latest.select("lookup_key", "kind", F.posexplode(_table_rows(F.col("body"))).alias("pos", "row"))
    return rows.where(F.col("pos") > 0).select(
        "lookup_key", "kind", (F.col("pos") - 1).cast("int").alias("ordinal"),
        F.get("row", 0).alias("name"), F.get("row", 1).alias("state"), F.get("row", 2).alias("code"))


def census_population_values(responses: DataFrame) -> DataFrame:
    """(source, year, code, population) from successful population responses with a
    data row; the latest such fetch of each key wins. A non-integer value is null."""
    ok = responses.where((F.col("kind") == "population") & (F.col("status") == 200)) \
                  .withColumn("rows", _table_rows(F.col("body"))) \
                  .where(F.size("rows") >= 2)
    latest = latest_by_key(ok.select("lookup_key", "rows", "fetched_at", "response_id"), ["lookup_key"])
    parts = F.split(F.col("lookup_key"), "/")
    return latest.select(
        F.get(parts, 0).alias("source"), F.get(parts, 1).try_cast("int").alias("year"),
        F.get(parts, 2).alias("code"),
        parse_integer(F.get(F.get(F.col("rows"), 1), 1), strip="").alias("population"))


# --------------------------------------------------------------------------- the same results in SQL
# DuckDB statements over lookup_responses that state what the parsed tables hold.

JSON_ZIP_CODES_SQL = r"""
WITH ok AS (
  SELECT lookup_key, body FROM lookup_responses
  WHERE kind = 'zip_json' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.places') = 'ARRAY'
), p AS (
  SELECT lookup_key, unnest(CAST(json_extract(body, '$.places') AS JSON[])) AS place FROM ok
)
SELECT DISTINCT lookup_key AS slug, place ->> 'post code' AS zip
FROM p
WHERE json_type(place) = 'OBJECT' AND json_type(place, '$."post code"') = 'VARCHAR'
  AND (place ->> 'post code') <> ''
"""

CENSUS_AREA_CANDIDATES_SQL = r"""
WITH latest AS (
  SELECT * FROM lookup_responses
  WHERE kind IN ('place_list', 'county_list') AND status = 200
  QUALIFY row_number() OVER (PARTITION BY kind, lookup_key ORDER BY fetched_at DESC, response_id DESC) = 1
), ok AS (
  SELECT * FROM latest WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT lookup_key, kind, CAST(i - 1 AS INTEGER) AS ordinal,
       body -> CAST(i AS INTEGER) ->> 0 AS name, body -> CAST(i AS INTEGER) ->> 1 AS state,
       body -> CAST(i AS INTEGER) ->> 2 AS code
FROM ok, range(1, CAST(json_array_length(body) AS BIGINT)) r(i)
"""

CENSUS_POPULATION_VALUES_SQL = r"""
WITH ok AS (
  SELECT * FROM lookup_responses
  WHERE kind = 'population' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'ARRAY' AND json_array_length(body) >= 2
), latest AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT split_part(lookup_key, '/', 1) AS source,
       TRY_CAST(split_part(lookup_key, '/', 2) AS INTEGER) AS year,
       split_part(lookup_key, '/', 3) AS code,
       CASE WHEN regexp_full_match(trim(body -> 1 ->> 1), '[+-]?[0-9]+')
            THEN CAST(trim(body -> 1 ->> 1) AS BIGINT) END AS population
FROM latest
"""
