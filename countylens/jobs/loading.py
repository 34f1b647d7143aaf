"""Jobs for link discovery, archive parsing and the bronze loads.

Jobs that write take a fresh run folder under the session's lake root, so
each run starts from an empty lake and never touches another run's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.jobs.regression import write_diagnostics
from countylens.plans import bronze as B
from countylens.plans import models as M
from countylens.plans import regression as RG
from countylens.plans.lake import BRONZE, GOLD, Lake
from countylens.plans.layers import transform_layers as build_layers
from countylens.session import materialise, new_run_dir
from countylens.sources import archives as A
from countylens.sources import links as LK
from countylens.tables import (LANDED_TABLES, LOAD_LOG, LOAD_LOG_SCHEMA, LOANS, WAGE_MEMBERS,
                               WAGES, Landed)


def new_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, new_run_dir(spark, label))


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    """Loan file links on catalogue pages: anchors titled '*.csv' with download addresses."""
    return LK.discover_links(Landed(spark, folder).catalogue_pages)


def scan_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Archive members worth parsing, with their sizes."""
    return A.scan_zip_members(Landed(spark, folder).wage_members)


def parse_csv_members(spark: SparkSession, folder: str) -> DataFrame:
    """Wage rows of every kept member that parses, aligned by column name."""
    return A.parse_csv_members(Landed(spark, folder).wage_members)


def member_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Kept members that cannot be parsed, with the reason."""
    return A.member_parse_errors(Landed(spark, folder).wage_members)


def load_loans_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load loan files not yet logged complete; return their merged rows."""
    t = Landed(spark, folder)
    lake = new_lake(spark, "loans")
    B.seed_load_log(lake, t.optional(LOAD_LOG, LOAD_LOG_SCHEMA))
    return B.load_new_loan_files(spark, t.table(LOANS), lake)


def load_wage_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Merge parsed members of new wage archives into the annual wage table."""
    t = Landed(spark, folder)
    lake = new_lake(spark, "wages")
    B.seed_wages(lake, t.table(WAGES))
    return B.load_wage_archives(spark, t.table(WAGE_MEMBERS), lake)


def load_census_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze census population table."""
    return B.load_census_estimates(spark, Landed(spark, folder).county_population,
                                   new_lake(spark, "census"))


def load_election_results(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze county election table."""
    return B.load_election_results(spark, Landed(spark, folder).county_votes,
                                   new_lake(spark, "elections"))


def load_rural_urban_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze rural-urban code table, copies removed."""
    return B.load_rural_urban_codes(spark, Landed(spark, folder).rural_urban_codes,
                                    new_lake(spark, "rural-urban"))


def load_area_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze wage-area title table."""
    return B.load_area_titles(spark, Landed(spark, folder).area_titles,
                              new_lake(spark, "area-titles"))


def _sources(spark: SparkSession, folder: str) -> dict:
    t = Landed(spark, folder)
    return {name: t.table(name) for name in LANDED_TABLES}


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Full bronze load of all seven tables; rows per bronze table."""
    return B.load_bronze(spark, _sources(spark, folder), new_lake(spark, "bronze"))


def transform_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, rebuild every model into its layer, and report rows per model."""
    lake = new_lake(spark, "layers")
    B.load_bronze(spark, _sources(spark, folder), lake)
    counts, _ = build_layers(spark, lake)
    return counts


def refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, rebuild the layers, fit both models and write their diagnostics."""
    lake = new_lake(spark, "refresh")
    B.load_bronze(spark, _sources(spark, folder), lake)
    _, gold = build_layers(spark, lake)
    reg = materialise(RG.regression_design(M.design_matrix(gold)))
    fits = RG.fit_models(reg)
    coefs = RG.coef_table(fits)
    coefs.write.mode("overwrite").parquet(lake.path(GOLD, "model_coefficients"))
    RG.fit_stats_table(spark, fits).write.mode("overwrite").parquet(
        lake.path(GOLD, "model_fit_stats"))
    residuals = materialise(RG.residual_table(fits))
    write_diagnostics(spark, fits, residuals, lake.path(GOLD, "model_diagnostics"))
    return spark.read.parquet(lake.path(GOLD, "model_coefficients")).select(
        "model", "term", "coef", "std_err", "statistic", "p_value", "ci_low", "ci_high")


def county_bridge_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """County bridge of the merged loans, stored in the bronze layer."""
    t, lake = Landed(spark, folder), new_lake(spark, "bridge")
    bridge = M.county_bridge(M.merged_loans(t.relief_loans), t.state_codes, t.county_population)
    lake.replace(bridge, BRONZE, "county_bridge")
    return lake.read(BRONZE, "county_bridge")
