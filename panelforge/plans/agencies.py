"""From agency report files to monthly offence rates per ZIP.

The stages, each a function from DataFrames to a DataFrame:

1. report catalog, layout, counts and parse checks (``panelforge.sources.reports``);
2. agency labels: police labels to city names, sheriff labels to county names;
3. components: joint and campus agencies expanded to their cities;
4. tiered matching of components and counties to gazetteer areas;
5. population per area and year from the estimate sources, summed per agency;
6. ZIP coverage from overrides or the ZIP directory;
7. rates on the dense study grid, fanned out to every covered ZIP, and the
   police and sheriff totals per ZIP and month.

Everything is joins and aggregations on keys; the only all-of-a-file work happens
inside one report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.text import (apply_substring_fixes, base_area_name, city_name_core,
                                       county_label, county_name_core, name_variants,
                                       normalize_text, slugify)
from panelforge.functions.values import format_month_year, rate_per_1000, round_half_even
from panelforge.operators.frames import sum_with_presence
from panelforge.operators.matching import jaccard_pairs, tiered_match
from panelforge.session import materialize, reuse
from panelforge.sources.tables import Tables, table_path
from panelforge.sources import reports as R

YEARS = (2018, 2023)
# Population sources in priority order; the decennial count is usable for 2020 only.
SOURCE_PRIORITY = ["acs1", "acs5", "decennial"]
DECENNIAL_YEAR = 2020


def year_range(years: tuple[int, int]) -> list[int]:
    return list(range(years[0], years[1] + 1))


# --------------------------------------------------------------------------- labels

def city_labels(catalog: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Police reports with a label -> (report_id, state, city).

    The label is normalised, agency words and 'city/town/village (of)' removed, and a
    whole-name typo fix of the report's state applied last.
    """
    police = catalog.where((F.col("kind") == "police") & F.col("has_label")) \
                    .select("report_id", "state", city_name_core(normalize_text(F.col("label"))).alias("core"))
    fixes = (name_fixes.where(F.col("kind") == "city")
             .groupBy("state", "typo").agg(F.min_by("correction", "ordinal").alias("correction")))
    joined = police.join(fixes, (police.state == fixes.state) & (police.core == fixes.typo), "left")
    return joined.select(police.report_id, police.state,
                         F.coalesce(fixes.correction, police.core).alias("city"))


def county_labels(catalog: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Sheriff reports with a label -> (report_id, state, county, display).

    Ordered substring typo fixes of the state, then sheriff/office words and 'county'
    removed; ``county`` is the stem plus ' county' ('' when nothing is left).
    """
    sheriff = catalog.where((F.col("kind") == "sheriff") & F.col("has_label")) \
                     .select("report_id", "state", normalize_text(F.col("label")).alias("norm"))
    fixes = (name_fixes.where(F.col("kind") == "county").groupBy("state")
             .agg(F.array_sort(F.collect_list(F.struct("ordinal", "fix_id", "typo", "correction"))).alias("fixes")))
    joined = sheriff.join(fixes, "state", "left")
    fixed = apply_substring_fixes(F.col("norm"), F.coalesce(F.col("fixes"), F.array().cast(
        "array<struct<ordinal:int,fix_id:bigint,typo:string,correction:string>>")))
    county = county_label(county_name_core(fixed))
    return joined.select("report_id", "state", county.alias("county")) \
                 .withColumn("display", F.initcap(F.col("county")))


def agency_components(cities: DataFrame, aliases: DataFrame) -> DataFrame:
    """(report_id, state, component): alias components for joint/campus agencies, else
    the city itself. Empty city names give no rows."""
    al = aliases.select(F.col("label").alias("city"), "state", "component").distinct()
    c = cities.where(F.col("city") != "")
    return (c.join(al, ["state", "city"], "left")
            .select("report_id", "state", F.coalesce(F.col("component"), F.col("city")).alias("component"))
            .distinct())


# --------------------------------------------------------------------------- matching

def gazetteer_bases(gazetteer: DataFrame) -> DataFrame:
    """(entry_id, kind, vintage, state, code, ordinal, base) for every gazetteer row."""
    return gazetteer.select("entry_id", "kind", "vintage", "state", "code", "ordinal",
                            base_area_name(F.col("name"), F.col("kind")).alias("base"))


def _strip_county(c):
    return F.regexp_replace(c, " county$", "")


def match_labels(components: DataFrame, counties: DataFrame) -> DataFrame:
    """All labels to match: (report_id, state, kind, label, match_label).

    ``match_label`` is what is compared: the component for police, the county name
    without its ' county' suffix for sheriffs.
    """
    pol = components.select("report_id", "state", F.lit("place").alias("kind"),
                            F.col("component").alias("label"), F.col("component").alias("match_label"))
    sh = counties.select("report_id", "state", F.lit("county").alias("kind"),
                         F.col("county").alias("label"), _strip_county(F.col("county")).alias("match_label"))
    return pol.unionByName(sh)


def match_candidates(bases: DataFrame, place_vintages=(2023, 2022), county_vintages=(2023,)) -> DataFrame:
    """Gazetteer candidates with their preference: vintage order, then list order."""
    def ranked(kind, vintages):
        rank = F.lit(None).cast("int")
        for i, v in reversed(list(enumerate(vintages))):
            rank = F.when(F.col("vintage") == v, F.lit(i)).otherwise(rank)
        return bases.where((F.col("kind") == kind) & F.col("vintage").isin(list(vintages))) \
                    .withColumn("vintage_rank", rank)
    return ranked("place", place_vintages).unionByName(ranked("county", county_vintages)) \
        .withColumn("rank", F.col("ordinal"))


def place_matches(components: DataFrame, counties: DataFrame, bases: DataFrame,
                  threshold: float = 0.8) -> DataFrame:
    """(report_id, label, code, vintage, tier): best gazetteer area per agency label."""
    labels = match_labels(components, counties).withColumnRenamed("label", "out_label") \
                                               .withColumnRenamed("match_label", "label")
    cands = match_candidates(bases).select("state", "kind", "base", "rank", "vintage_rank",
                                           "vintage", "code", "entry_id")
    m = tiered_match(labels, cands, ["state", "kind"], threshold)
    return m.select("report_id", F.col("out_label").alias("label"), "code", "vintage",
                    F.col("tier").cast("int").alias("tier"), "kind")


def name_similarity(components: DataFrame, counties: DataFrame, bases: DataFrame,
                    threshold: float = 0.8, vintage: int = 2023) -> DataFrame:
    """(report_id, label, entry_id, score) for same-state pairs with Jaccard >= threshold."""
    labels = match_labels(components, counties).select(
        "report_id", "state", "kind", F.col("match_label").alias("label")).where(F.col("label") != "")
    cands = bases.where(F.col("vintage") == vintage).select("state", "kind", "base", "entry_id") \
                 .where(F.col("base") != "")
    uniq = labels.select("state", "kind", "label").distinct()
    pairs = jaccard_pairs(uniq, cands, ["state", "kind"], threshold)
    return labels.join(pairs, ["state", "kind", "label"]).select("report_id", "label", "entry_id", "score")


# --------------------------------------------------------------------------- population

def population_choice(estimates: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(kind, code, year, source, population): first usable source per area and year."""
    prio = F.array_position(F.array(*[F.lit(s) for s in SOURCE_PRIORITY]), F.col("source"))
    usable = estimates.where(
        F.col("year").between(*years) & F.col("population").isNotNull() & (prio > 0)
        & ((F.col("source") != "decennial") | (F.col("year") == DECENNIAL_YEAR)))
    best = usable.groupBy("kind", "code", "year").agg(
        F.min_by(F.struct("source", "population"), prio).alias("b"))
    return best.select("kind", "code", "year", "b.source", "b.population")


def agency_label_years(components: DataFrame, counties: DataFrame, matches: DataFrame,
                       choice: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Every agency label and study year with its matched code and chosen population
    (null when the label is unmatched or the area-year has no usable estimate)."""
    labels = match_labels(components, counties).select("report_id", "kind", "label")
    m = matches.select("report_id", "label", "code")
    ly = labels.join(m, ["report_id", "label"], "left") \
               .withColumn("year", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))))
    return ly.join(choice.select("kind", "code", "year", "population"), ["kind", "code", "year"], "left")


def agency_population(label_years: DataFrame, matches: DataFrame) -> DataFrame:
    """(report_id, year, population): sum over an agency's labels, only when every label
    is matched and has a population for that year. A code matched twice counts twice."""
    matched_reports = matches.select("report_id").distinct()
    agg = label_years.groupBy("report_id", "year").agg(
        F.sum("population").alias("population"),
        (F.count("population") == F.count(F.lit(1))).alias("complete"))
    return agg.where("complete").join(matched_reports, "report_id") \
              .select("report_id", F.col("year").cast("int"), F.col("population").cast("bigint"))


def population_failures(label_years: DataFrame) -> DataFrame:
    """(report_id, label, code, year) of matched labels lacking a chosen population."""
    return label_years.where(F.col("code").isNotNull() & F.col("population").isNull()) \
                      .select("report_id", "label", "code", F.col("year").cast("int"))


# --------------------------------------------------------------------------- coverage

def slug_variants(components: DataFrame) -> DataFrame:
    """(state, component, position, variant, slug) for each distinct component."""
    c = components.select("state", "component").distinct()
    return c.select("state", "component", F.posexplode(name_variants(F.col("component"))).alias("position", "variant")) \
            .withColumn("slug", slugify(F.col("variant")))


def component_zips(components: DataFrame, overrides: DataFrame, directory: DataFrame,
                   variants: DataFrame) -> DataFrame:
    """(state, component, zip): override ZIPs when the component has any, else all
    directory ZIPs (any provider) of its first variant slug that has some."""
    ov = overrides.select("state", "component", "zip").distinct()
    with_ov = ov.select("state", "component").distinct()
    places = directory.where(F.col("kind") == "place").select("state", "slug", "zip")
    hits = variants.join(with_ov, ["state", "component"], "left_anti").join(places, ["state", "slug"])
    first = hits.groupBy("state", "component").agg(F.min("position").alias("position"))
    looked_up = hits.join(first, ["state", "component", "position"]).select("state", "component", "zip")
    return ov.unionByName(looked_up).distinct()


def agency_coverage(components: DataFrame, counties: DataFrame, comp_zips: DataFrame,
                    directory: DataFrame) -> DataFrame:
    """(report_id, zip): ZIPs of every agency whose components all have ZIPs."""
    comp = components.join(comp_zips, ["state", "component"], "left")
    per = comp.groupBy("report_id").agg(
        F.count_distinct("component").alias("n_comp"),
        F.count_distinct(F.when(F.col("zip").isNotNull(), F.col("component"))).alias("n_with"))
    complete = per.where(F.col("n_comp") == F.col("n_with")).select("report_id")
    police = comp.where(F.col("zip").isNotNull()).join(complete, "report_id").select("report_id", "zip")
    cz = directory.where(F.col("kind") == "county").select("state", "slug", "zip")
    sheriff = counties.where(F.col("county") != "") \
        .select("report_id", "state", slugify(F.col("county")).alias("slug")) \
        .join(cz, ["state", "slug"]).select("report_id", "zip")
    return police.unionByName(sheriff).distinct()


# --------------------------------------------------------------------------- rates

def agency_month_rates(agencies: DataFrame, counts: DataFrame, population: DataFrame,
                       years: tuple[int, int] = YEARS) -> DataFrame:
    """Dense grid of each agency's months with offences (or null), population and rate.

    ``agencies``: report_id of fully resolved agencies. ``population`` must hold every
    study year of each agency.
    """
    grid = agencies.select(
        "report_id",
        F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")) \
        .select("report_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = grid.join(counts, ["report_id", "year", "month"], "left") \
              .join(population, ["report_id", "year"])
    return out.select("report_id", F.col("year").cast("int"), F.col("month").cast("int"),
                      F.col("offences").cast("bigint"), F.col("population").cast("bigint"),
                      rate_per_1000(F.col("offences"), F.col("population")).alias("rate"))


def zip_month_rates(rates: DataFrame, coverage: DataFrame) -> DataFrame:
    """Copy each agency-month rate, unweighted, to every ZIP the agency covers."""
    return rates.join(coverage, "report_id").select(
        "report_id", format_month_year(F.col("year"), F.col("month")).alias("month"),
        F.col("zip").alias("zipcode"), F.col("rate").alias("crime_rate_per_1000"),
        "year", F.col("month").alias("month_no"))


def source_totals(police: DataFrame, sheriff: DataFrame) -> DataFrame:
    """(source, zipcode, year, month, total, has_value) per source, ZIP and month."""
    both = police.select(F.lit("police").alias("source"), "*") \
        .unionByName(sheriff.select(F.lit("sheriff").alias("source"), "*"))
    return sum_with_presence(both, ["source", "zipcode", "year", "month_no"], "crime_rate_per_1000")


def combined_rates(police: DataFrame, sheriff: DataFrame) -> DataFrame:
    """(year, month_no, month, zipcode, crime_rate_per_1000): sum of every non-null rate
    of both sources, rounded to 4 places; null when no row has a number."""
    both = police.select("zipcode", "year", "month_no", "crime_rate_per_1000") \
        .unionByName(sheriff.select("zipcode", "year", "month_no", "crime_rate_per_1000"))
    agg = both.groupBy("zipcode", "year", "month_no").agg(
        F.sum("crime_rate_per_1000").alias("s"))
    return agg.select("year", "month_no", format_month_year(F.col("year"), F.col("month_no")).alias("month"),
                      "zipcode", round_half_even(F.col("s"), 4).alias("crime_rate_per_1000"))


def partial_rate_spells(rates: DataFrame, coverage: DataFrame) -> DataFrame:
    """(zipcode, first_month, last_month, months, silent_agencies): unbroken runs of months in which some
    agencies of a ZIP have a rate and others have none, so that the combined rate is too low.

    ``rates``: report_id, year, month, rate. ``coverage``: report_id, zip.
    """
    served = rates.join(coverage, "report_id").select(
        F.col("zip").alias("zipcode"), "report_id", (F.col("year") * 12 + F.col("month") - 1).alias("at"), F.col("rate").isNull().alias("silent"))
    partial = served.groupBy("zipcode", "at").agg(F.bool_or("silent").alias("some"), F.bool_and("silent").alias("all")).where("some and not all")
    # months in a row keep their distance to their number within the ZIP
    runs = partial.select("zipcode", "at", (F.col("at") - F.row_number().over(Window.partitionBy("zipcode").orderBy("at"))).alias("run"))
    first_day = lambda at: F.make_date(F.floor(at / 12).cast("int"), (at % 12 + 1).cast("int"), F.lit(1))
    return (served.where("silent").join(runs, ["zipcode", "at"]).groupBy("zipcode", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count_distinct("report_id").alias("silent_agencies"))
            .select("zipcode", first_day(F.col("first")).alias("first_month"), first_day(F.col("last")).alias("last_month"),
                    (F.col("last") - F.col("first") + 1).cast("int").alias("months"), "silent_agencies"))


# --------------------------------------------------------------------------- whole job

class AgencyJob:
    """The report-to-rate job over one set of input tables, with every stage exposed.

    Stages are built lazily and shared, so a caller asking for several outputs gets
    one plan per output that reuses the same definitions.
    """

    def __init__(self, reports: DataFrame, name_fixes: DataFrame, aliases: DataFrame,
                 gazetteer: DataFrame, estimates: DataFrame, overrides: DataFrame,
                 directory: DataFrame, years: tuple[int, int] = YEARS, threshold: float = 0.8):
        self.reports, self.name_fixes, self.aliases = reports, name_fixes, aliases
        self.gazetteer, self.estimates = gazetteer, estimates
        self.overrides, self.directory = overrides, directory
        self.years, self.threshold = years, threshold
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, t, **kw) -> "AgencyJob":
        return cls(t.agency_reports, t.name_fixes, t.agency_aliases, t.gazetteer, t.estimates,
                   t.zip_overrides, t.zip_directory, **kw)

    def _keep(self, name: str, build) -> DataFrame:
        """Compute a stage once per job and keep it as a reliable checkpoint, so later
        stages read the stored rows instead of re-planning (and re-parsing) its inputs."""
        if name not in self._stored:
            self._stored[name] = materialize(build())
        return self._stored[name]

    def catalog(self):
        return self.parsed().select("report_id", "path", "kind", "state", "label",
                                    F.col("label").isNotNull().alias("has_label"))

    def parsed(self):
        """One row per report: its label, header, parse checks and count cells, without its text."""
        return self._keep("parsed", lambda: R.parsed_reports(self.reports, self.years))

    def checks(self):
        return self.parsed().drop("cells")

    def counts(self):
        return R.report_month_cells(self.parsed())

    def quarantine(self):
        return self.checks().where(F.col("reason").isNotNull()).select("report_id", "path", "reason")

    def cities(self):
        return self._keep("cities", lambda: city_labels(self.catalog(), self.name_fixes))

    def counties(self):
        return self._keep("counties", lambda: county_labels(self.catalog(), self.name_fixes))

    def components(self):
        return self._keep("components", lambda: agency_components(self.cities(), self.aliases))

    def bases(self):
        return self._keep("bases", lambda: gazetteer_bases(self.gazetteer))

    def matches(self):
        return self._keep("matches", lambda: place_matches(self.components(), self.counties(),
                                                           self.bases(), self.threshold))

    def similarity(self):
        return name_similarity(self.components(), self.counties(), self.bases(), self.threshold)

    def choice(self):
        return population_choice(self.estimates, self.years)

    def label_years(self):
        return self._keep("label_years", lambda: agency_label_years(
            self.components(), self.counties(), self.matches(), self.choice(), self.years))

    def population(self):
        return self._keep("population", lambda: agency_population(self.label_years(), self.matches()))

    def population_failures(self):
        return population_failures(self.label_years())

    def variants(self):
        return slug_variants(self.components())

    def coverage(self):
        def build():
            cz = component_zips(self.components(), self.overrides, self.directory, self.variants())
            return agency_coverage(self.components(), self.counties(), cz, self.directory)
        return self._keep("coverage", build)

    def resolution(self):
        """Per .csv report: the first failing step, parse checks first, then matching,
        population and coverage (null when the agency is fully resolved)."""
        return self.steps().select("report_id", "path", "kind", F.coalesce("parse_reason", "link_reason").alias("reason"))

    def failures(self):
        """Per .csv report without rates: what to mend first. The agency's label, match, population
        and ZIPs come before the layout of the file."""
        no_label = F.when(F.col("parse_reason") == "no_label", F.col("parse_reason"))
        return (self.steps().select("report_id", "path", "kind", F.coalesce(no_label, "link_reason", "parse_reason").alias("reason"))
                .where(F.col("reason").isNotNull()))

    def steps(self):
        """Per .csv report: the first parse check that fails, and the first step that fails to link its
        agency to places, population and ZIPs."""
        return self._keep("steps", self._steps)

    def _steps(self):
        n_years = self.years[1] - self.years[0] + 1
        labels = match_labels(self.components(), self.counties()).select("report_id", "label")
        m = self.matches().select("report_id", "label", F.lit(True).alias("hit"))
        lab = labels.join(m, ["report_id", "label"], "left").groupBy("report_id").agg(
            F.count(F.lit(1)).alias("n_labels"), F.count("hit").alias("n_hits"))
        pop = self.population().groupBy("report_id").agg(F.count(F.lit(1)).alias("n_years"))
        cov = self.coverage().select("report_id").distinct().withColumn("covered", F.lit(True))
        c = self.checks().select("report_id", "path", "kind", "reason") \
            .join(lab, "report_id", "left").join(pop, "report_id", "left").join(cov, "report_id", "left")
        reason = (F.when(F.coalesce(F.col("n_labels"), F.lit(0)) == 0, F.lit("no_match"))
                   .when(F.col("n_hits") < F.col("n_labels"), F.lit("no_match"))
                   .when(F.coalesce(F.col("n_years"), F.lit(0)) < n_years, F.lit("no_population"))
                   .when(F.col("covered").isNull(), F.lit("no_zips")))
        return c.select("report_id", "path", "kind", F.col("reason").alias("parse_reason"), reason.alias("link_reason"))

    def agencies(self, kind: str | None = None):
        r = self.resolution().where(F.col("reason").isNull())
        if kind:
            r = r.where(F.col("kind") == kind)
        return r.select("report_id")

    def month_rates(self, kind: str | None = None):
        return agency_month_rates(self.agencies(kind), self.counts(), self.population(), self.years)

    def zip_rates(self, kind: str):
        return zip_month_rates(self.month_rates(kind), self.coverage())


JOB_TABLES = ("agency_reports", "name_fixes", "agency_aliases", "gazetteer", "estimates",
              "zip_overrides", "zip_directory")


def agency_job(spark, data_dir: str, **kw) -> AgencyJob:
    """The job over one folder of input tables, shared by every published table of the
    session while those input files stay unchanged."""
    return reuse(spark, f"agency_job{sorted(kw.items())}", [table_path(data_dir, t) for t in JOB_TABLES],
                 lambda: AgencyJob.from_tables(Tables(spark, data_dir), **kw))


# --------------------------------------------------------------------------- the same results in SQL
# DuckDB statements over the input tables for the stages that SQL states directly.

AREA_POPULATION_CHOICE_SQL = r"""
SELECT kind, code, year, source, population FROM (
  SELECT kind, code, year, source, population,
         row_number() OVER (PARTITION BY kind, code, year
                            ORDER BY CASE source WHEN 'acs1' THEN 1 WHEN 'acs5' THEN 2 ELSE 3 END) AS rn
  FROM estimates
  WHERE year BETWEEN 2018 AND 2023 AND population IS NOT NULL
    AND (source IN ('acs1', 'acs5') OR (source = 'decennial' AND year = 2020))
) t WHERE rn = 1
"""

GAZETTEER_BASE_NAMES_SQL = r"""
WITH n AS (
  SELECT *, trim(regexp_replace(regexp_replace(lower(strip_accents(split_part(name, ',', 1))),
                                               '[().,]+', ' ', 'g'), '\s+', ' ', 'g')) AS norm
  FROM gazetteer
)
SELECT entry_id, kind, vintage, state, code,
       trim(regexp_replace(CASE WHEN kind = 'county' THEN regexp_replace(norm, '\bcounty\b', '', 'g')
                                ELSE regexp_replace(norm, '\b(city|town|village|cdp|balance)\b', '', 'g') END,
                           '\s+', ' ', 'g')) AS base
FROM n
"""
