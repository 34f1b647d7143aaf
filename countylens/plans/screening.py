"""Signs of loans to businesses that may not exist.

Loans are reduced to one row each, as their latest file has them, and then to
spellings, sectors and borrowers. What is suspicious is worked out on those
small tables and joined back to the loans once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.functions import keys as K
from countylens.plans import models as M
from countylens.plans import reports as R
from countylens.session import materialise

SPELLING = ("project_state", "project_county_name")


def spelling_areas(loans: DataFrame, states: DataFrame, population: DataFrame) -> DataFrame:
    """Codes of the counties that each loan spelling is mapped to: (project_state, project_county_name, area_fips)."""
    bridge = M.bridge_for_spellings(loans.select(*SPELLING), states, population)
    return bridge.join(M.state_lookup(states), "state_name").select(
        F.col("stusab").alias("project_state"), "project_county_name", "area_fips").distinct()


def _sector_prefixes(sectors: DataFrame) -> DataFrame:
    """First two digits of the industry codes that each sector covers; '31-33' covers three."""
    ends = F.split("industry_code", "-")
    covered = F.sequence(ends[0].cast("int"), F.element_at(ends, -1).cast("int"))
    return sectors.select("industry_code").distinct().select(
        "industry_code", F.explode(F.transform(covered, lambda n: F.lpad(n.cast("string"), 2, "0"))).alias("prefix"))


def _loans_by_sector(latest: DataFrame, areas: DataFrame, wages: DataFrame) -> DataFrame:
    """Loans, jobs and private establishments of each county and sector that has any of both."""
    mix = R.county_industry_mix(wages)
    firms = (R.sector_wages(wages).groupBy(K.fips_pad("area_fips").alias("area_fips"), "industry_code")
             .agg(F.sum("annual_avg_estabs").alias("establishments")))
    counts = latest.groupBy(*SPELLING, F.substring("naics_code", 1, 2).alias("prefix")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("jobs_reported").alias("jobs_reported"))
    placed = counts.join(areas, list(SPELLING)).join(_sector_prefixes(mix), "prefix")
    placed = placed.groupBy("area_fips", "industry_code").agg(
        F.sum("loans").alias("loans"), F.sum("jobs_reported").alias("jobs_reported"))
    jobs = mix.select("area_fips", "industry_code", "annual_avg_emplvl")
    return placed.join(firms, ["area_fips", "industry_code"]).join(jobs, ["area_fips", "industry_code"])


def loans_per_establishment(loans: DataFrame, states: DataFrame, population: DataFrame,
                            wages: DataFrame) -> DataFrame:
    """Loans against the private establishments that exist, by county and sector.

    A loan counts in every county that its spelling is mapped to. Withheld wage
    rows still tell the number of establishments.
    """
    latest = materialise(R.latest_loan_state(loans).select(*SPELLING, "naics_code", "jobs_reported"))
    found = _loans_by_sector(latest, spelling_areas(latest, states, population), wages)
    return found.select("area_fips", "industry_code", "loans", "establishments",
                        F.try_divide("loans", "establishments").alias("loans_per_establishment"),
                        "jobs_reported", "annual_avg_emplvl")


def screen_loans(loans: DataFrame, states: DataFrame, population: DataFrame, wages: DataFrame,
                 codes: DataFrame) -> DataFrame:
    """Loans with at least one sign of a business that may not exist, and their signs.

    The signs are a borrower with several loans in the county, a farm in an
    urban county, and a sector of the county with more loans than firms. A loan
    that lacks the data for a sign does not have it.
    """
    latest = materialise(R.latest_loan_state(loans))
    areas = materialise(spelling_areas(latest, states, population))
    urban = M.county_urbanicity(codes).where(F.col("urbanicity") == "urban")
    urban = areas.join(urban, "area_fips", "left_semi").select(*SPELLING).distinct()

    sectors = _loans_by_sector(latest, areas, wages).where(F.col("loans") > F.col("establishments"))
    crowded = areas.join(sectors, "area_fips").join(_sector_prefixes(sectors), "industry_code")
    crowded = crowded.select(*SPELLING, "prefix").distinct().withColumn("crowded_sector", F.lit(True))

    borrower = ["project_state", "county_key", "borrower_key"]
    repeated = R.repeated_borrowers_of(latest).select(*borrower, F.lit(True).alias("repeat_borrower"))

    marked = latest.select(
        "loan_number", "borrower_name", *SPELLING, "lender", "current_approval_amount", "naics_code",
        F.substring("naics_code", 1, 2).alias("prefix"), R.borrower_key("borrower_name").alias("borrower_key"),
        K.loan_name_key(*SPELLING).alias("county_key"))
    marked = (marked.join(repeated, borrower, "left").join(crowded, [*SPELLING, "prefix"], "left")
              .join(urban.withColumn("_urban", F.lit(True)), list(SPELLING), "left"))
    signs = {"repeat_borrower": F.col("repeat_borrower"), "crowded_sector": F.col("crowded_sector"),
             "urban_farm": F.col("_urban") & R.is_farm(F.col("naics_code"))}
    marked = marked.withColumns({name: F.coalesce(sign, F.lit(False)) for name, sign in signs.items()})
    return marked.where("repeat_borrower OR urban_farm OR crowded_sector").select(
        "loan_number", "borrower_name", *SPELLING, "lender", "current_approval_amount",
        "repeat_borrower", "urban_farm", "crowded_sector")
