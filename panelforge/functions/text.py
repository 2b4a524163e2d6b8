"""Name normalisation used to match agency labels with gazetteer areas.

Everything here is a Column expression. The only Python piece is ``ascii_fold``
(Unicode NFKD decomposition, which Spark has no built-in for); it runs as an
Arrow-batched pandas UDF and should be applied to distinct names, not to facts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with every non-ASCII character dropped."""
    def fold(v):
        if v is None:
            return None
        return unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")
    return s.map(fold)


def collapse_spaces(c: Column) -> Column:
    """Whitespace runs become one space; leading and trailing spaces go."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def normalize_text(c: Column) -> Column:
    """NFKD to ASCII, lower case, runs of ( ) . , to one space, whitespace collapsed.

    Hyphens and apostrophes are kept. 'Cañón (St. Mary),  AZ' -> 'canon st mary az'.
    """
    s = F.lower(ascii_fold(c))
    s = F.regexp_replace(s, r"[().,]+", " ")
    return collapse_spaces(s)


# Agency words removed from police labels, as whole words.
CITY_AGENCY_WORDS = r"\b(police department|pd|sheriff(?:'s)? office|sheriff(?:'s)? dept)\b"


def city_name_core(normalized: Column) -> Column:
    """City name from a normalised police label, before whole-name typo fixes.

    Removes agency words, then 'city of' / 'town of' / 'village of', then the bare
    words city, town and village. 'town of alder pd' -> 'alder', 'birch city pd' -> 'birch'.
    """
    s = F.regexp_replace(normalized, CITY_AGENCY_WORDS, "")
    s = F.regexp_replace(s, r"\b(city|town|village)\s+of\s+", "")
    s = F.regexp_replace(s, r"\b(city|town|village)\b", "")
    return collapse_spaces(s)


def county_name_core(fixed: Column) -> Column:
    """County stem from a normalised, typo-fixed sheriff label (no ' county' suffix).

    Removes, in order and as whole words: 'county sheriff(')s office', 'co so' (space
    optional), 'sheriff(')s office', 'so', 'dept' and 'county'.
    """
    s = F.regexp_replace(fixed, r"\bcounty\s+sheriff(?:'s)?\s+office\b", "")
    s = F.regexp_replace(s, r"\bco\s*so\b", "")
    s = F.regexp_replace(s, r"\bsheriff(?:'s)?\s+office\b", "")
    s = F.regexp_replace(s, r"\bso\b", "")
    s = F.regexp_replace(s, r"\bdept\b", "")
    s = F.regexp_replace(s, r"\bcounty\b", "")
    return collapse_spaces(s)


def county_label(stem: Column) -> Column:
    """Stem plus ' county', or '' when nothing is left."""
    return F.when(stem == "", F.lit("")).otherwise(F.concat(stem, F.lit(" county")))


def apply_substring_fixes(c: Column, fixes: Column) -> Column:
    """Apply an ordered array of struct<typo, correction>, each replacing every occurrence."""
    return F.aggregate(fixes, c, lambda acc, f: F.replace(acc, f["typo"], f["correction"]))


def base_area_name(name: Column, kind: Column) -> Column:
    """Gazetteer base name: text before the first comma, normalised, without the words
    city, town, village, cdp and balance (places) or county (counties).

    'Birch City city, Somestate' -> 'birch'.
    """
    s = normalize_text(F.substring_index(name, ",", 1))
    s = F.when(kind == "county", F.regexp_replace(s, r"\bcounty\b", "")) \
         .otherwise(F.regexp_replace(s, r"\b(city|town|village|cdp|balance)\b", ""))
    return collapse_spaces(s)


def tokens(c: Column) -> Column:
    """Distinct whitespace-separated tokens of a string (empty array for '')."""
    return F.array_distinct(F.array_remove(F.split(c, r"\s+"), ""))


def token_jaccard(a: Column, b: Column) -> Column:
    """Shared over total distinct tokens; 0.0 when either side has none."""
    ta, tb = tokens(a), tokens(b)
    inter = F.size(F.array_intersect(ta, tb))
    union = F.size(F.array_union(ta, tb))
    return F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0)) \
            .otherwise(inter.cast("double") / union.cast("double"))


def slugify(c: Column) -> Column:
    """Lower case, each run outside a-z0-9 becomes '-', hyphens trimmed. ' St. Mary ' -> 'st-mary'."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "-"), r"^-+|-+$", "")


def name_variants(c: Column) -> Column:
    """Ordered lookup variants of a city name.

    The name; name + ' city' and name + ' town' unless it has either word; then the
    name with hyphens as spaces if it has a hyphen, else spaces as hyphens if it has a
    space. Repeats (ignoring case) are dropped and positions close up.
    'elm grove' -> [elm grove, elm grove city, elm grove town, elm-grove].
    """
    base = F.trim(c)
    has_ct = base.rlike(r"(?i)\b(city|town)\b")
    raw = F.array(
        base,
        F.when(~has_ct, F.concat(base, F.lit(" city"))),
        F.when(~has_ct, F.concat(base, F.lit(" town"))),
        F.when(F.instr(base, "-") > 0, F.replace(base, F.lit("-"), F.lit(" ")))
         .when(F.instr(base, " ") > 0, F.replace(base, F.lit(" "), F.lit("-"))),
    )
    present = F.filter(F.array_compact(raw), lambda v: v != "")
    return F.filter(
        present,
        lambda v, i: ~F.exists(F.slice(present, 1, i), lambda u: F.lower(u) == F.lower(v)),
    )
