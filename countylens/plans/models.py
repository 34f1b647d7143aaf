"""The county models: bronze bridge, silver summaries and the gold feature view.

Each model is a pure function from DataFrames to a DataFrame. Large inputs are
reduced before they are joined: loans to one row per spelling, the population
table to one row per county, so the joins that follow are between tables of
county size, which adaptive execution broadcasts by their measured size.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.functions import keys as K
from countylens.operators.merge import latest_per_key
from countylens.session import materialise
from countylens.tables import LOAN_KEY

log = logging.getLogger(__name__)

AMOUNT_COLUMNS = ("initial_approval_amount", "current_approval_amount", "payroll_proceed",
                  "forgiveness_amount")

# Postal codes of territories and military mail left out of the county bridge.
BRIDGE_EXCLUDED_STATES = ("PR", "MP", "AE", "VI", "AS", "GU")

# Population groups summed over male and female counts, with their output names.
POPULATION_GROUPS = (
    ("white_population", "wa"),
    ("black_population", "ba"),
    ("native_american_population", "ia"),
    ("asian_population", "aa"),
    ("native_hawaiian_pacific_islander_population", "na"),
    ("multi_ethnic_population", "tom"),
    ("hispanic_population", "h"),
)

# Census vintage and age group of the population summary (latest vintage, all ages).
CENSUS_YEAR = 12
CENSUS_AGE_GROUP = 0

# Payroll rows summarised per area: all industries, private ownership, base year.
WAGE_INDUSTRY = "10"
WAGE_OWNERSHIP = 5
WAGE_YEAR = 2019

ELECTION_YEAR = 2016
PARTIES = (("republican", "REPUBLICAN"), ("democrat", "DEMOCRAT"), ("other", "OTHER"))

FEATURE_COLUMNS = ("county", "state", "urbanicity", "ppp_loan_amount", "total_annual_wages",
                   "yoy_job_change_pct", "wage_adjusted_ppp_loan_amount", "white_pop_share",
                   "black_pop_share", "asian_pop_share", "native_pop_share", "hispanic_share",
                   "trump_share")
DESIGN_COLUMNS = tuple(c for c in FEATURE_COLUMNS
                       if c not in ("ppp_loan_amount", "total_annual_wages"))
DESIGN_NUMERIC = DESIGN_COLUMNS[3:]
# Fixed row order of the design: state, county and urbanicity as bytes, then the numbers.
DESIGN_ROW_ORDER = ("state", "county", "urbanicity", *DESIGN_NUMERIC)


# ---------------------------------------------------------------- loans

def merged_loans(loans: DataFrame, columns=None) -> DataFrame:
    """One row per (loan_number, filename): the line with the greatest source_line."""
    return latest_per_key(loans, LOAN_KEY, ["source_line"], columns=columns)


def state_lookup(states: DataFrame) -> DataFrame:
    """Distinct (stusab, state_name) pairs of the crosswalk."""
    return states.select("stusab", "state_name").distinct()


def loan_spellings(loans: DataFrame, excluded_states=BRIDGE_EXCLUDED_STATES) -> DataFrame:
    """Distinct (project_state, project_county_name) typed on loans, names not NULL."""
    rows = loans.where(F.col("project_county_name").isNotNull())
    if excluded_states:
        rows = rows.where(~F.col("project_state").isin(list(excluded_states)))
    return rows.select("project_state", "project_county_name").distinct()


def features_from_loans(loans: DataFrame, states: DataFrame, population: DataFrame,
                        wages: DataFrame, votes: DataFrame, codes: DataFrame,
                        merged: bool = False, with_keys: bool = False) -> DataFrame:
    """The gold feature view from the source tables, reading the loans once.

    The feature view keeps only bridge rows whose spelling has loan totals, so
    the bridge is built from the spellings of the per-spelling totals. Those
    totals (one row per spelling) are stored once, so the loans are scanned
    and merged a single time for both branches.
    """
    per_spelling = materialise(spelling_totals(loans, merged))
    return county_features(
        county_loans_from_totals(per_spelling, states),
        bridge_for_spellings(per_spelling, states, population),
        county_census(population), county_wages(wages), county_elections(votes),
        county_urbanicity(codes), with_keys)


def census_counties(population: DataFrame) -> DataFrame:
    """Distinct census counties with their match key and five-digit code."""
    return (population.select("stname", "ctyname", "state", "county").distinct()
            .select(F.col("stname"), F.col("ctyname"),
                    K.fips_compose("state", "county").alias("area_fips"),
                    K.census_name_key("ctyname").alias("name_key")))


def bridge_for_spellings(spellings: DataFrame, states: DataFrame, population: DataFrame,
                         excluded_states=BRIDGE_EXCLUDED_STATES) -> DataFrame:
    """Census counties matching each distinct (project_state, project_county_name).

    A spelling's bridge rows depend on the spelling alone, so any set of
    spellings (all landed ones, or only those with loan totals) can be
    bridged without rereading the loans.
    """
    rows = spellings.where(F.col("project_county_name").isNotNull())
    if excluded_states:
        rows = rows.where(~F.col("project_state").isin(list(excluded_states)))
    named = (rows.select("project_state", "project_county_name").distinct()
             .join(state_lookup(states), F.col("project_state") == F.col("stusab"))
             .select("state_name", "project_state", "project_county_name",
                     K.loan_name_key("project_state", "project_county_name").alias("name_key")))
    counties = census_counties(population)
    matched = named.join(
        counties, (named.state_name == counties.stname) & (named.name_key == counties.name_key))
    return matched.select(
        named.state_name, named.project_county_name,
        counties.ctyname.alias("census_county_name"), counties.area_fips).distinct()


def county_bridge(loans: DataFrame, states: DataFrame, population: DataFrame,
                  excluded_states=BRIDGE_EXCLUDED_STATES) -> DataFrame:
    """Loan county spelling per state mapped to the census counties whose keys match.

    Both sides are reduced to distinct names before the join, so the join runs
    between tables of county size instead of between every loan and every
    census row of its county.
    """
    return bridge_for_spellings(loan_spellings(loans, excluded_states), states, population,
                                excluded_states)


def spelling_totals(loans: DataFrame, merged: bool = False) -> DataFrame:
    """Loan dollar sums per (project_state, project_county_name), NULL names dropped."""
    cols = ["project_state", "project_county_name", *AMOUNT_COLUMNS]
    rows = loans if merged else merged_loans(loans, columns=list(LOAN_KEY) + cols)
    return (rows.where(F.col("project_county_name").isNotNull())
            .groupBy("project_state", "project_county_name")
            .agg(*[F.sum(c).alias(c) for c in AMOUNT_COLUMNS]))


def county_loans_from_totals(per_spelling: DataFrame, states: DataFrame) -> DataFrame:
    """Per-spelling sums joined to state names and summed per (state_name, name)."""
    joined = per_spelling.join(state_lookup(states),
                               F.col("project_state") == F.col("stusab"))
    return (joined.groupBy("state_name", "project_county_name")
            .agg(*[F.sum(c).alias(c) for c in AMOUNT_COLUMNS]))


def county_loans(loans: DataFrame, states: DataFrame, merged: bool = False) -> DataFrame:
    """Loan dollar totals per state and county name exactly as typed.

    Loans are merged on (loan_number, filename) first unless ``merged``. Sums
    are taken per (postal code, name) before the state lookup, so the join
    sees one row per spelling rather than one per loan.
    """
    return county_loans_from_totals(spelling_totals(loans, merged), states)


# ---------------------------------------------------------------- silver summaries

def county_census(population: DataFrame, year: int = CENSUS_YEAR,
                  age_group: int = CENSUS_AGE_GROUP) -> DataFrame:
    """Population by race and Hispanic origin per county for one vintage, all ages."""
    rows = population.where((F.col("year") == year) & (F.col("agegrp") == age_group))
    return rows.select(
        K.fips_compose("state", "county").alias("area_fips"),
        F.col("tot_pop").alias("total_population"),
        *[(F.col(f"{g}_male") + F.col(f"{g}_female")).alias(name)
          for name, g in POPULATION_GROUPS])


def county_wages(wages: DataFrame, industry: str = WAGE_INDUSTRY, ownership: int = WAGE_OWNERSHIP,
                 year: int = WAGE_YEAR) -> DataFrame:
    """Payroll per area with job change and wages per job, for one industry, owner and year.

    wages_per_job is rounded half up on the exact quotient (decimal division),
    so it does not depend on binary floating point.
    """
    rows = wages.where((F.col("industry_code") == F.lit(industry))
                       & (F.col("own_code") == ownership) & (F.col("year") == year)
                       & (F.col("total_annual_wages") > 0))
    jobs = F.col("annual_avg_emplvl")
    per_job = F.try_divide(F.col("total_annual_wages").cast("decimal(20,0)"),
                           jobs.cast("decimal(20,0)"))
    return rows.select(
        K.fips_pad("area_fips").alias("area_fips"),
        F.col("total_annual_wages"),
        F.try_divide(F.col("oty_annual_avg_emplvl_chg").cast("double"), jobs.cast("double"))
        .alias("yoy_job_change_pct"),
        F.round(per_job, 2).cast("double").alias("wages_per_job"))


def party_pivot(votes: DataFrame, group_cols, parties=PARTIES) -> DataFrame:
    """Sum of candidate votes per group for each listed party, and their total.

    Listed parties become conditional sums, so no extra job discovers pivot
    values; a party without rows, or with only NULL votes, gives NULL.
    """
    sums = [F.sum(F.when(F.col("party") == F.lit(value), F.col("candidatevotes"))).alias(name)
            for name, value in parties]
    out = votes.groupBy(*group_cols).agg(*sums)
    total = None
    for name, _ in parties:
        total = F.col(name) if total is None else total + F.col(name)
    return out.withColumn("total", total)


def county_elections(votes: DataFrame, year: int = ELECTION_YEAR, pad_first: bool = True
                     ) -> DataFrame:
    """Presidential votes of one year per stored county code, pivoted by party."""
    pivot = party_pivot(votes.where(F.col("year") == year), ["county_fips", "year"])
    return pivot.select(K.fips_repair("county_fips", pad_first).alias("area_fips"),
                        "year", "republican", "democrat", "other", "total")


def county_urbanicity(codes: DataFrame) -> DataFrame:
    """Urban, suburban or rural label per county from its continuum code."""
    return codes.distinct().select(K.fips_pad("fips").alias("area_fips"),
                                   K.case_band("rucc_2013").alias("urbanicity"))


# ---------------------------------------------------------------- gold

# The gold features over the six county models, with the county's code and name on loans. County facts are
# joined on the code first, then given to every loan spelling of the county.
KEYED_FEATURES_QUERY = """
WITH counties AS (
    SELECT area_fips, urbanicity, total_annual_wages, yoy_job_change_pct,
           try_divide(CAST(white_population AS DOUBLE), total_population) AS white_pop_share,
           try_divide(CAST(black_population AS DOUBLE), total_population) AS black_pop_share,
           try_divide(CAST(asian_population AS DOUBLE), total_population) AS asian_pop_share,
           try_divide(CAST(native_american_population + native_hawaiian_pacific_islander_population
                           AS DOUBLE), total_population) AS native_pop_share,
           try_divide(CAST(hispanic_population AS DOUBLE), total_population) AS hispanic_share,
           try_divide(CAST(republican AS DOUBLE), total) AS trump_share
    FROM {census} JOIN {wages} USING (area_fips) JOIN {elections} USING (area_fips)
         JOIN {urbanicity} USING (area_fips)),
spellings AS (
    SELECT area_fips, project_county_name, census_county_name AS county, state_name AS state,
           current_approval_amount AS ppp_loan_amount
    FROM {loans} JOIN {bridge} USING (state_name, project_county_name))
SELECT area_fips, project_county_name, county, state, urbanicity, ppp_loan_amount, total_annual_wages, yoy_job_change_pct,
       try_divide(ppp_loan_amount, CAST(total_annual_wages AS DOUBLE)) AS wage_adjusted_ppp_loan_amount,
       white_pop_share, black_pop_share, asian_pop_share, native_pop_share, hispanic_share, trump_share
FROM spellings JOIN counties USING (area_fips)
"""
FEATURES_QUERY = f"SELECT {', '.join(FEATURE_COLUMNS)} FROM ({KEYED_FEATURES_QUERY})"


def county_features(loans_by_county: DataFrame, bridge: DataFrame, census: DataFrame,
                    wages: DataFrame, elections: DataFrame, urbanicity: DataFrame,
                    with_keys: bool = False) -> DataFrame:
    """Gold feature view: wage-adjusted loans, population shares, vote share, urbanicity.

    A county missing from any input has no row, and a repeated key multiplies
    rows. Division by zero or NULL gives NULL. ``with_keys`` adds the
    county's code and its name as typed on loans.
    """
    query = KEYED_FEATURES_QUERY if with_keys else FEATURES_QUERY
    return census.sparkSession.sql(query, loans=loans_by_county, bridge=bridge, census=census,
                                   wages=wages, elections=elections, urbanicity=urbanicity)


def missing(c: str, dtype: str):
    """NULL test for a column, also true for NaN in floating columns."""
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete_rows_filter(df: DataFrame, columns) -> object:
    types = dict(df.dtypes)
    cond = None
    for c in columns:
        ok = ~missing(c, types[c])
        cond = ok if cond is None else cond & ok
    return cond


class IncompleteDesign(ValueError):
    """Raised when the strict design matrix finds incomplete rows."""


def design_matrix(features: DataFrame, strict: bool = False, report: bool = True) -> DataFrame:
    """Regression input: features without the dollar totals, complete rows only.

    Rows with a NULL or NaN in any of the 11 columns are dropped; infinite
    values stay. The number of incomplete rows is logged, and with ``strict``
    any incomplete row raises instead of being dropped.
    """
    design = features.select(*DESIGN_COLUMNS)
    ok = complete_rows_filter(design, DESIGN_COLUMNS)
    if strict or report:
        bad = design.agg(F.count_if(~ok).alias("bad")).first()["bad"]
        if bad:
            log.warning("design matrix: %d incomplete feature rows", bad)
            if strict:
                raise IncompleteDesign(f"{bad} feature rows have missing values")
    return design.where(ok)


def report_repeated_areas(elections: DataFrame) -> int:
    """Log, and return, how many area codes occur in more than one row of the election pivot."""
    repeated = elections.groupBy("area_fips").count().where("area_fips IS NOT NULL AND count > 1").count()
    if repeated:
        log.warning("county elections: %d area codes occur in more than one row", repeated)
    return repeated


def completeness_report(features: DataFrame) -> DataFrame:
    """Per column of the feature view: rows, missing values and incomplete rows."""
    types = dict(features.dtypes)
    any_missing = None
    for c in features.columns:
        m = missing(c, types[c])
        any_missing = m if any_missing is None else any_missing | m
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(any_missing).alias("incomplete_rows")]
    aggs += [F.count_if(missing(c, types[c])).alias(f"m_{i}")
             for i, c in enumerate(features.columns)]
    totals = features.agg(*aggs)
    pairs = ", ".join(f"'{c}', m_{i}" for i, c in enumerate(features.columns))
    return totals.select(
        "rows", "incomplete_rows",
        F.expr(f"stack({len(features.columns)}, {pairs}) AS (column_name, missing)")
    ).select("column_name", F.col("rows").cast("long"), F.col("missing").cast("long"),
             F.col("incomplete_rows").cast("long"))


def check_complete(report: DataFrame) -> None:
    """Raise when a completeness report shows incomplete rows."""
    row = report.agg(F.max("incomplete_rows").alias("n")).first()
    if row and row["n"]:
        raise IncompleteDesign(f"{row['n']} feature rows have missing values")
