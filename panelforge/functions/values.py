"""Value parsing and formatting: ZIPs, numbers, months, dates, rates, rounding.

All are null-safe Column expressions that never raise under ANSI mode: bad input
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def extract_zip(c: Column) -> Column:
    """First run of five ASCII digits, else null. '85001-1234' -> '85001', '7740' -> null."""
    return F.regexp_substr(c, F.lit("[0-9]{5}"))


def strict_zip(c: Column) -> Column:
    """The value trimmed of whitespace when it is exactly five ASCII digits, else null."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]{5}$"), t)


def pad_zip(c: Column) -> Column:
    """Left-pad with zeros to five characters; longer values are kept whole."""
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def parse_decimal(c: Column, strip: str = ",") -> Column:
    """Remove the characters in ``strip``, trim, and parse a plain decimal number.

    Anything that is not an optionally signed decimal ('2,500-', '-', 'N', '1d',
    'nan') is null.
    """
    s = F.trim(F.translate(c, strip, "")) if strip else F.trim(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double"))


def parse_integer(c: Column, strip: str = ",") -> Column:
    """Remove ``strip`` characters, trim, parse an optionally signed integer as BIGINT."""
    s = F.trim(F.translate(c, strip, "")) if strip else F.trim(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def year_in_name(c: Column) -> Column:
    """The first '20' plus two digits in a text (such as a file name), as INT, else null."""
    return F.regexp_substr(c, F.lit("20[0-9]{2}")).try_cast("int")


def parse_month_year(c: Column) -> Column:
    """struct<year, month> from ' 3 / 2019 '; null for anything else or a month outside 1-12."""
    pat = r"^\s*([0-9]{1,2})\s*/\s*([0-9]{4})\s*$"
    m = F.regexp_extract(c, pat, 1).try_cast("int")
    y = F.regexp_extract(c, pat, 2).try_cast("int")
    ok = c.rlike(pat) & m.between(1, 12)
    return F.when(ok, F.struct(y.alias("year"), m.alias("month")))


def format_month_year(year: Column, month: Column) -> Column:
    """Zero-padded 'MM/YYYY'; null when either part is null."""
    return F.when(year.isNotNull() & month.isNotNull(),
                  F.format_string("%02d/%d", month, year))


def parse_review_time(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY/MM/DD HH:MM:SS' with a valid calendar date, else null."""
    dash = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    slash = F.try_to_timestamp(c, F.lit("yyyy/MM/dd HH:mm:ss"))
    ok = c.rlike(r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(ok, F.coalesce(dash, slash).cast("timestamp_ntz"))


def round_half_even(c: Column, places: int) -> Column:
    """NumPy-style rounding: rint(x * 10^p) / 10^p (ties to even on the scaled value)."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def rate_per_1000(count: Column, population: Column, places: int = 2) -> Column:
    """count / population * 1000, rounded; null when count is null or population <= 0."""
    raw = count.cast("double") / population.cast("double") * F.lit(1000.0)
    return F.when(count.isNotNull() & (population > 0), round_half_even(raw, places))


def plain_decimal_text(c: Column) -> Column:
    """A double as plain decimal text without exponent that parses back to the same value.

    Spark prints doubles from 1e7 up (and below 1e-3) as '1.23456785E7'. Such values
    have at most 17 significant digits, so a DECIMAL(38, 18) cast of the shortest
    representation keeps them exactly; trailing zeros are then trimmed. Other values
    keep Spark's shortest round-trip text.
    """
    s = c.cast("string")
    d = c.cast("decimal(38,18)").cast("string")
    d = F.regexp_replace(F.regexp_replace(d, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    return F.when(F.instr(s, "E") > 0, d).otherwise(s)


def parse_number(c: Column, strip: str = "") -> Column:
    """Like ``parse_decimal`` but also accepts an exponent ('1.23456785E7'), as written
    by CSV writers for large or small doubles. 'nan', 'inf' and '1d' stay null."""
    s = F.trim(F.translate(c, strip, "")) if strip else F.trim(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))
