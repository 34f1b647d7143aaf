"""Jobs for the county keys and models, each reading a folder of landed tables.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions import keys as K
from countylens.plans import layers as L
from countylens.plans import models as M
from countylens.plans.lake import BRONZE, GOLD, SILVER, Lake
from countylens.session import materialise, new_run_dir
from countylens.tables import Landed


def loan_name_key(spark: SparkSession, folder: str) -> DataFrame:
    """Match key of every county spelling typed on loans, per state."""
    loans = Landed(spark, folder).relief_loans
    return (loans.where(F.col("project_county_name").isNotNull())
            .select("project_state", "project_county_name").distinct()
            .withColumn("name_key", K.loan_name_key("project_state", "project_county_name")))


def census_name_key(spark: SparkSession, folder: str) -> DataFrame:
    """Match key of every census county name."""
    pop = Landed(spark, folder).county_population
    return (pop.select("ctyname").distinct()
            .withColumn("name_key", K.census_name_key("ctyname")))


def fips_compose(spark: SparkSession, folder: str) -> DataFrame:
    """Five-character county code from numeric state and county codes."""
    pop = Landed(spark, folder).county_population
    return (pop.select("state", "county").distinct()
            .withColumn("area_fips", K.fips_compose("state", "county")))


def fips_pad(spark: SparkSession, folder: str) -> DataFrame:
    """Five-character code from a numeric code that lost its leading zero."""
    codes = Landed(spark, folder).rural_urban_codes
    return codes.select("fips").distinct().withColumn("area_fips", K.fips_pad("fips"))


def fips_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Five-character codes from election county codes stored in mixed forms."""
    votes = Landed(spark, folder).county_votes
    return (votes.where(F.col("county_fips").isNotNull()).select("county_fips").distinct()
            .withColumn("area_fips", K.fips_repair("county_fips")))


def _stored(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    """The model, stored as a table of its layer in a lake of its own."""
    return L.store_model(Lake(spark, new_run_dir(spark, "model")), layer, name, df)


def county_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Loan county spellings mapped to census counties by normalised name; a bronze table."""
    t = Landed(spark, folder)
    return _stored(spark, BRONZE, L.BRIDGE_MODEL, M.county_bridge(t.relief_loans, t.state_codes, t.county_population))


def county_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loan dollar totals by state and county name as typed; a silver table."""
    t = Landed(spark, folder)
    return _stored(spark, SILVER, L.LOANS_MODEL, M.county_loans(t.relief_loans, t.state_codes))


def county_census(spark: SparkSession, folder: str) -> DataFrame:
    """County population by race and Hispanic origin, latest vintage, all ages; a silver table."""
    return _stored(spark, SILVER, L.CENSUS_MODEL, M.county_census(Landed(spark, folder).county_population))


def county_wages(spark: SparkSession, folder: str) -> DataFrame:
    """Private-sector 2019 payroll per area with job change and wages per job; a silver table."""
    return _stored(spark, SILVER, L.WAGES_MODEL, M.county_wages(Landed(spark, folder).wage_annual))


def county_elections(spark: SparkSession, folder: str) -> DataFrame:
    """2016 presidential votes per county code pivoted by party; a silver table.

    The number of area codes that occur in more than one row is logged.
    """
    return _stored(spark, SILVER, L.ELECTIONS_MODEL, M.county_elections(Landed(spark, folder).county_votes))


def county_urbanicity(spark: SparkSession, folder: str) -> DataFrame:
    """Urbanicity label per county from its rural-urban continuum code; a silver table."""
    return _stored(spark, SILVER, L.URBANICITY_MODEL, M.county_urbanicity(Landed(spark, folder).rural_urban_codes))


def features_from(t: Landed, with_keys: bool = False) -> DataFrame:
    """The gold feature view built from the landed tables of ``t``."""
    return M.features_from_loans(t.relief_loans, t.state_codes, t.county_population, t.wage_annual,
                                 t.county_votes, t.rural_urban_codes, with_keys=with_keys)


def county_features(spark: SparkSession, folder: str) -> DataFrame:
    """Gold county feature view, published over the stored county models."""
    t, lake = Landed(spark, folder), Lake(spark, new_run_dir(spark, "features"))
    models = L.build_models(lake, t.relief_loans, t.state_codes, t.county_population, t.wage_annual,
                            t.county_votes, t.rural_urban_codes)
    return models[GOLD, L.FEATURES_MODEL]


def design_matrix(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Regression input: complete gold feature rows without the dollar totals.

    With ``strict`` an incomplete row raises instead of being dropped.

    The county features are stored once, so counting incomplete rows for the
    report does not run the joins a second time.
    """
    return M.design_matrix(materialise(features_from(Landed(spark, folder))), strict=strict)


def completeness_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Missing values per column of the gold feature view; with ``strict`` incomplete rows raise."""
    features = features_from(Landed(spark, folder))
    if strict:
        features = materialise(features)
        M.design_matrix(features, strict=True)
    return M.completeness_report(features)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five design rows in a fixed order (a top-5 report)."""
    design = M.design_matrix(features_from(Landed(spark, folder)), report=False)
    return design.orderBy(*M.DESIGN_ROW_ORDER).limit(5)


def county_elections_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The county party pivot for every election year, with the Republican share."""
    votes = Landed(spark, folder).county_votes
    pivot = M.party_pivot(votes, ["county_fips", "year"])
    return pivot.select(
        K.fips_repair("county_fips").alias("area_fips"), "county_fips", "year",
        "republican", "democrat", "other", "total",
        F.try_divide(F.col("republican").cast("double"), F.col("total").cast("double"))
        .alias("republican_share"))
