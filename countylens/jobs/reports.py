"""Jobs for the quality and summary reports, each reading a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.jobs.models import features_from
from countylens.plans import accounting as AC
from countylens.plans import models as M
from countylens.plans import reports as R
from countylens.plans import screening as SC
from countylens.plans.lake import Lake
from countylens.session import materialise, new_run_dir
from countylens.tables import LANDED_TABLES, LOAD_LOG, LOAD_LOG_SCHEMA, Landed


def unmatched_county_names(spark: SparkSession, folder: str) -> DataFrame:
    """Loan spellings that match no census county, with loans and dollars."""
    t = Landed(spark, folder)
    return R.unmatched_county_names(t.relief_loans, t.state_codes, t.county_population)


def suggest_county_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest census county of each spelling that matches none, with the loans it would recover."""
    t = Landed(spark, folder)
    return R.suggest_county_matches(t.relief_loans, t.state_codes, t.county_population)


def repeat_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers that hold several loans in one county under one name."""
    return R.repeat_borrowers(Landed(spark, folder).relief_loans)


def loans_per_establishment(spark: SparkSession, folder: str) -> DataFrame:
    """Loans against existing private establishments by county and sector."""
    t = Landed(spark, folder)
    return SC.loans_per_establishment(t.relief_loans, t.state_codes, t.county_population, t.wage_annual)


def screen_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with signs of businesses that may not exist."""
    t = Landed(spark, folder)
    return SC.screen_loans(t.relief_loans, t.state_codes, t.county_population, t.wage_annual, t.rural_urban_codes)


def reconcile_loans(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of the landed lines of each loan file; unused lines are stored with their reason."""
    t, lake = Landed(spark, folder), Lake(spark, new_run_dir(spark, "reconcile"))
    return AC.reconcile_loans(lake, t.relief_loans, t.state_codes, t.county_population, t.wage_annual,
                              t.county_votes, t.rural_urban_codes)


def county_match_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the share of spellings and loans that reach a census county."""
    t = Landed(spark, folder)
    return R.county_match_rate_by_state(t.relief_loans, t.state_codes, t.county_population)


def duplicate_feature_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Counties with more than one row in the gold feature view."""
    return R.duplicate_feature_keys(features_from(Landed(spark, folder)))


def election_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired election codes that occur in more than one 2016 pivot row."""
    votes = Landed(spark, folder).county_votes
    return R.election_key_collisions(R.election_pivot_with_codes(votes))


def unknown_state_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose project state is no postal code of the crosswalk."""
    t = Landed(spark, folder)
    return R.unknown_state_loans(t.relief_loans, t.state_codes)


def bridge_ambiguous_names(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings mapped to more than one census county."""
    t = Landed(spark, folder)
    return R.bridge_ambiguous_names(
        M.county_bridge(t.relief_loans, t.state_codes, t.county_population))


def loan_totals_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Loan counts and dollar totals per state or territory."""
    t = Landed(spark, folder)
    return R.loan_totals_by_state(t.relief_loans, t.state_codes)


def wage_adjusted_loans_by_urbanicity(spark: SparkSession, folder: str) -> DataFrame:
    """Loan dollars per payroll dollar by urbanicity, pooled and averaged."""
    return R.wage_adjusted_loans_by_urbanicity(features_from(Landed(spark, folder)))


def top_counties_by_wage_adjusted_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The five counties per state with the most loan dollars per payroll dollar."""
    return R.top_counties_by_wage_adjusted_loans(features_from(Landed(spark, folder)))


def lender_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Each lender's loans, dollar share and largest state."""
    return R.lender_concentration(Landed(spark, folder).relief_loans)


def forgiveness_rate_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Share of approved dollars forgiven per census county."""
    t = Landed(spark, folder)
    per_spelling = materialise(M.spelling_totals(t.relief_loans))
    return R.forgiveness_rate_by_county(
        M.county_loans_from_totals(per_spelling, t.state_codes),
        M.bridge_for_spellings(per_spelling, t.state_codes, t.county_population))


def wage_growth_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Private payroll and employment change from 2019 to 2020 per area."""
    return R.wage_growth_by_county(Landed(spark, folder).wage_annual)


def suppressed_wage_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas dropped from, or kept with undefined ratios in, county wages."""
    return R.suppressed_wage_areas(Landed(spark, folder).wage_annual)


def incomplete_vote_counties(spark: SparkSession, folder: str) -> DataFrame:
    """2016 pivot rows whose total is missing, with the absent parties."""
    return R.incomplete_vote_counties(Landed(spark, folder).county_votes)


def wage_area_titles(spark: SparkSession, folder: str) -> DataFrame:
    """County wage summary with each area's published title."""
    t = Landed(spark, folder)
    return R.wage_area_titles(M.county_wages(t.wage_annual), t.area_titles)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value profile of every column of the ten landed tables."""
    t = Landed(spark, folder)
    return R.null_profile({name: t.table(name) for name in LANDED_TABLES})


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files with a complete load in the log, with their last successful load."""
    t = Landed(spark, folder)
    return R.loaded_files(t.optional(LOAD_LOG, LOAD_LOG_SCHEMA), t.relief_loans)


def latest_loan_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every loan across landed files."""
    return R.latest_loan_state(Landed(spark, folder).relief_loans)


def loan_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Loans present in more than one file, with their first and last amounts."""
    return R.loan_revisions(Landed(spark, folder).relief_loans)


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landed file before and after merging repeated keys."""
    return R.file_row_counts(Landed(spark, folder).relief_loans)


def replacement_char_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loan rows per file damaged by invalid bytes."""
    return R.replacement_char_report(Landed(spark, folder).relief_loans)


def county_industry_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every sector's share of an area's private 2019 payroll and jobs."""
    return R.county_industry_mix(Landed(spark, folder).wage_annual)


def loan_approvals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approved loans of each state by month, with typical size and running total."""
    t = Landed(spark, folder)
    return R.loan_approvals_by_month(t.relief_loans, t.state_codes)


def farm_loans_by_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Farm loans of each lender and how many went to urban counties, where few farms are."""
    t = Landed(spark, folder)
    return R.farm_loans_by_lender(t.relief_loans, t.state_codes, t.county_population, t.rural_urban_codes)
