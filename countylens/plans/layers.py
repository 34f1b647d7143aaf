"""Rebuild the county models from bronze tables into bronze, silver and gold layers.

The bridge is stored in bronze, the five county summaries in silver, and the
features are published in gold as a catalog view over the stored tables, so they
are evaluated on read. Stored tables cut the lineage of each model, so the view
and the fits that read it plan against small county tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.plans import bronze as B
from countylens.plans import models as M
from countylens.plans.lake import BRONZE, GOLD, SILVER, Lake
from countylens.session import materialise
from countylens.tables import POPULATION_SCHEMA, RURAL_URBAN_SCHEMA, STATE_SCHEMA, VOTES_SCHEMA

BRIDGE_MODEL = "census_ppp_county_bridge"
LOANS_MODEL = "county_level_ppp_loans"
CENSUS_MODEL = "county_census_2019"
WAGES_MODEL = "county_qcew_summary"
ELECTIONS_MODEL = "county_2016_election_results"
URBANICITY_MODEL = "urban_rural_designations"
FEATURES_MODEL = "wage_adjusted_ppp_target"


# The stored models, by the names that the feature query gives them.
FEATURE_INPUTS = {"loans": (SILVER, LOANS_MODEL), "bridge": (BRONZE, BRIDGE_MODEL),
                  "census": (SILVER, CENSUS_MODEL), "wages": (SILVER, WAGES_MODEL),
                  "elections": (SILVER, ELECTIONS_MODEL), "urbanicity": (SILVER, URBANICITY_MODEL)}


def store_model(lake: Lake, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Store a model as a table of its layer, in place of an earlier one, and return it."""
    lake.replace(df, layer, name)
    stored = lake.read(layer, name)
    if name == ELECTIONS_MODEL:
        M.report_repeated_areas(stored)
    return stored


def publish_features(lake: Lake) -> DataFrame:
    """Publish the gold feature view over the stored models; later sessions can read it too."""
    tables = {role: f"`{layer}`.`{name}`" for role, (layer, name) in FEATURE_INPUTS.items()}
    return lake.publish_view(M.FEATURES_QUERY.format(**tables), GOLD, FEATURES_MODEL)


def build_models(lake: Lake, loans: DataFrame, states: DataFrame, population: DataFrame,
                 wages: DataFrame, votes: DataFrame, codes: DataFrame, merged: bool = False
                 ) -> dict[tuple[str, str], DataFrame]:
    """Store all models built from the source tables and publish the gold view; (layer, name) to rows.

    ``merged`` tells that the loans have one row per (loan_number, filename) already.
    Loans are read once: their totals by spelling are stored, and both the county
    totals and the bridge follow from these.
    """
    totals = materialise(M.spelling_totals(loans, merged))
    built = {(BRONZE, BRIDGE_MODEL): M.bridge_for_spellings(totals, states, population),
             (SILVER, LOANS_MODEL): M.county_loans_from_totals(totals, states),
             (SILVER, CENSUS_MODEL): M.county_census(population),
             (SILVER, WAGES_MODEL): M.county_wages(wages),
             (SILVER, ELECTIONS_MODEL): M.county_elections(votes),
             (SILVER, URBANICITY_MODEL): M.county_urbanicity(codes)}
    stored = {(layer, name): store_model(lake, layer, name, df) for (layer, name), df in built.items()}
    return stored | {(GOLD, FEATURES_MODEL): publish_features(lake)}


def transform_layers(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Build every model from the lake's bronze tables.

    Returns (rows per model, the gold feature view).
    """
    models = build_models(
        lake, B.read_bronze_loans(lake), lake.read(BRONZE, B.STATES_TABLE, STATE_SCHEMA),
        lake.read(BRONZE, B.CENSUS_TABLE, POPULATION_SCHEMA), B.read_bronze_wages(lake),
        lake.read(BRONZE, B.ELECTIONS_TABLE, VOTES_SCHEMA),
        lake.read(BRONZE, B.RURAL_URBAN_TABLE, RURAL_URBAN_SCHEMA), merged=True)
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("model"),
                     F.col("rows").cast("long")) for (layer, name), df in models.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts, models[GOLD, FEATURES_MODEL]


def refresh_layers(spark: SparkSession, sources: dict, lake: Lake, strict: bool = False) -> DataFrame:
    """Load what is new in ``sources`` into bronze and rebuild the layers; the gold feature view.

    The lake keeps its tables and load logs, so a later process that is given
    the same root loads only new files and finishes loads that stopped. The
    number of incomplete gold rows is logged; with ``strict`` any of them raises.
    """
    B.load_bronze(spark, sources, lake)
    _, gold = transform_layers(spark, lake)
    M.design_matrix(gold, strict=strict)
    return gold
