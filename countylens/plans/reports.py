"""Quality and summary reports over loans, bridge, features and reference tables.

Every report aggregates before it joins: loans are reduced to one row per
spelling, lender or file first, so joins run between small tables and hot
keys are collapsed by partial aggregation ahead of each shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countylens.functions import keys as K
from countylens.operators.merge import latest_per_key
from countylens.operators.nearest import nearest_names
from countylens.plans import models as M
from countylens.session import materialise
from countylens.tables import LOAN_COLUMNS, LOAN_KEY

REPLACEMENT_CHAR = "�"


def _bridge_spellings(loans: DataFrame, states: DataFrame,
                      excluded=M.BRIDGE_EXCLUDED_STATES) -> DataFrame:
    """Merged loans eligible for the bridge, counted per (state_name, spelling)."""
    cols = list(LOAN_KEY) + ["project_state", "project_county_name", "current_approval_amount"]
    rows = (M.merged_loans(loans, columns=cols)
            .where(F.col("project_county_name").isNotNull()
                   & ~F.col("project_state").isin(list(excluded))))
    per_code = (rows.groupBy("project_state", "project_county_name")
                .agg(F.count(F.lit(1)).alias("loans"),
                     F.sum("current_approval_amount").alias("current_approval_amount")))
    named = (per_code.join(M.state_lookup(states), F.col("project_state") == F.col("stusab"))
             .drop("stusab"))
    # One row per spelling, stored once: the report and its bridge both read it.
    return materialise(named)


def unmatched_county_names(loans: DataFrame, states: DataFrame, population: DataFrame
                           ) -> DataFrame:
    """Loan spellings that reach no census county, with their loans and dollars.

    Loans of an unknown or missing state are among them, those of territories
    and military mail are not.
    """
    cols = list(LOAN_KEY) + ["project_state", "project_county_name", "current_approval_amount"]
    rows = M.merged_loans(loans, columns=cols).where(F.col("project_county_name").isNotNull())
    rows = rows.where(~F.coalesce(F.col("project_state"), F.lit("")).isin(*M.BRIDGE_EXCLUDED_STATES))
    spellings = materialise(rows.groupBy("project_state", "project_county_name").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("current_approval_amount").alias("current_approval_amount")))
    matched = (M.bridge_for_spellings(spellings, states, population)
               .join(M.state_lookup(states), "state_name")
               .select(F.col("stusab").alias("project_state"), "project_county_name").distinct())
    unmatched = spellings.join(matched, ["project_state", "project_county_name"], "left_anti")
    key = K.loan_name_key("project_state", "project_county_name").alias("name_key")
    return unmatched.select("project_state", "project_county_name", key, "loans",
                            "current_approval_amount")


def suggest_county_matches(loans: DataFrame, states: DataFrame, population: DataFrame) -> DataFrame:
    """The census county nearest to each loan spelling that reaches none, with the loans at stake.

    Match keys are compared by edit distance within the spelling's state. Of
    counties equally near, the one with the smallest code is named and
    ``candidates`` counts them; far matches stay, for the reader to judge.
    """
    unmatched = materialise(unmatched_county_names(loans, states, population)
                            .join(M.state_lookup(states), F.col("project_state") == F.col("stusab")))
    counties = M.census_counties(population).withColumnRenamed("stname", "state_name")
    near = nearest_names(unmatched, counties, "state_name", "name_key")
    found = near.join(counties.withColumnRenamed("name_key", "nearest"), ["state_name", "nearest"])
    best = found.groupBy("state_name", "name_key").agg(
        F.min(F.struct("area_fips", "ctyname")).alias("first"), F.min("distance").cast("long").alias("distance"),
        F.count_distinct("area_fips").alias("candidates"))
    return unmatched.join(best, ["state_name", "name_key"]).select(
        "project_state", "project_county_name", "name_key", F.col("first.ctyname").alias("census_county_name"),
        "first.area_fips", "distance", "candidates", "loans", "current_approval_amount")


def county_match_rate_by_state(loans: DataFrame, states: DataFrame, population: DataFrame
                               ) -> DataFrame:
    """Share of spellings and of loans per state that reach a census county."""
    per_code = _bridge_spellings(loans, states)
    spellings = (per_code.groupBy("state_name", "project_county_name")
                 .agg(F.sum("loans").alias("loans")))
    matched = (M.bridge_for_spellings(per_code, states, population)
               .select("state_name", "project_county_name").distinct()
               .withColumn("matched", F.lit(True)))
    flagged = spellings.join(matched, ["state_name", "project_county_name"], "left")
    is_matched = F.coalesce(F.col("matched"), F.lit(False))
    out = flagged.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("names"),
        F.count_if(is_matched).alias("matched_names"),
        F.sum("loans").cast("long").alias("loans"),
        F.coalesce(F.sum(F.when(is_matched, F.col("loans"))), F.lit(0)).cast("long")
        .alias("matched_loans"))
    return out.withColumn("matched_loan_share",
                          F.try_divide(F.col("matched_loans").cast("double"),
                                       F.col("loans").cast("double")))


def duplicate_feature_keys(features: DataFrame) -> DataFrame:
    """(state, county) pairs with more than one feature row."""
    return (features.groupBy("state", "county")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("ppp_loan_amount").alias("ppp_loan_amount"))
            .where(F.col("rows") > 1))


def election_key_collisions(elections: DataFrame, votes: DataFrame | None = None,
                            year: int = M.ELECTION_YEAR) -> DataFrame:
    """Repaired codes behind more than one pivot row, with their stored forms."""
    rows = elections.where(F.col("area_fips").isNotNull())
    if "county_fips" not in rows.columns:
        raise ValueError("elections must carry county_fips; use election_pivot_with_codes")
    return (rows.groupBy("area_fips")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("county_fips").alias("stored_forms"))
            .where(F.col("rows") > 1))


def election_pivot_with_codes(votes: DataFrame, year: int = M.ELECTION_YEAR) -> DataFrame:
    """The county election pivot keeping the stored county code beside the repaired one."""
    pivot = M.party_pivot(votes.where(F.col("year") == year), ["county_fips", "year"])
    return pivot.withColumn("area_fips", K.fips_repair("county_fips"))


def incomplete_vote_counties(votes: DataFrame, year: int = M.ELECTION_YEAR) -> DataFrame:
    """Pivot rows whose total is NULL, with the parties that are absent, in party order."""
    pivot = election_pivot_with_codes(votes, year).where(F.col("total").isNull())
    names = F.array(*[F.when(F.col(name).isNull(), F.lit(value)) for name, value in M.PARTIES])
    return pivot.select("area_fips", "county_fips",
                        F.array_join(names, ",").alias("missing_parties"))


def unknown_state_loans(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Merged loans whose project state is no postal code of the crosswalk, per state text."""
    cols = list(LOAN_KEY) + ["project_state", "current_approval_amount"]
    per_state = (M.merged_loans(loans, columns=cols)
                 .groupBy("project_state")
                 .agg(F.count(F.lit(1)).alias("loans"),
                      F.sum("current_approval_amount").alias("current_approval_amount")))
    known = states.select(F.col("stusab").alias("project_state")).distinct()
    unknown = per_state.join(known, "project_state", "left_anti")
    return unknown.select("project_state", "loans", "current_approval_amount")


def bridge_ambiguous_names(bridge: DataFrame) -> DataFrame:
    """Spellings that the bridge maps to two or more county codes."""
    return (bridge.groupBy("state_name", "project_county_name")
            .agg(F.count_distinct("area_fips").alias("counties"),
                 F.array_join(F.array_sort(F.collect_set("area_fips")), ",")
                 .alias("area_fips_list"))
            .where(F.col("counties") >= 2))


def loan_totals_by_state(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Loan counts and dollar totals per state or territory from merged loans."""
    cols = list(LOAN_KEY) + ["project_state", "current_approval_amount", "payroll_proceed",
                             "forgiveness_amount"]
    rows = M.merged_loans(loans, columns=cols)
    # Partial sums per postal code and loan keep the state join small; distinct
    # loan numbers are counted from per-(state, loan) rows.
    per_loan = (rows.groupBy("project_state", "loan_number")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("current_approval_amount").alias("c"),
                     F.sum("payroll_proceed").alias("p"),
                     F.sum("forgiveness_amount").alias("f"),
                     F.count("forgiveness_amount").alias("fn")))
    joined = per_loan.join(M.state_lookup(states), F.col("project_state") == F.col("stusab"))
    return joined.groupBy("state_name").agg(
        F.sum("n").cast("long").alias("loans"),
        F.count_distinct("loan_number").alias("distinct_loans"),
        F.sum("c").alias("current_approval_amount"),
        F.sum("p").alias("payroll_proceed"),
        F.sum("f").alias("forgiveness_amount"),
        F.sum("fn").cast("long").alias("forgiven_loans"))


def wage_adjusted_loans_by_urbanicity(features: DataFrame) -> DataFrame:
    """Loan dollars per payroll dollar by urbanicity: pooled, mean and median over counties."""
    both = F.col("ppp_loan_amount").isNotNull() & F.col("total_annual_wages").isNotNull()
    loans, wages = (F.sum(F.when(both, F.col(c)).cast("double"))
                    for c in ("ppp_loan_amount", "total_annual_wages"))
    return features.where(F.col("urbanicity").isNotNull()).groupBy("urbanicity").agg(
        F.count(F.lit(1)).alias("counties"),
        F.try_divide(loans, wages).alias("pooled_ratio"),
        F.avg("wage_adjusted_ppp_loan_amount").alias("mean_ratio"),
        F.median("wage_adjusted_ppp_loan_amount").alias("median_ratio"))


def top_counties_by_wage_adjusted_loans(features: DataFrame, per_state: int = 5) -> DataFrame:
    """The counties with the highest loan dollars per payroll dollar in each state (top-k)."""
    ranked = features.where(F.col("wage_adjusted_ppp_loan_amount").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("wage_adjusted_ppp_loan_amount").desc(),
                                            F.col("county"), F.col("ppp_loan_amount").desc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= per_state)
            .select("state", F.col("rank").cast("long"), "county",
                    "wage_adjusted_ppp_loan_amount", "ppp_loan_amount"))


def lender_concentration(loans: DataFrame) -> DataFrame:
    """Each lender's loans, dollars and share of all dollars, and its largest state."""
    cols = list(LOAN_KEY) + ["lender", "project_state", "current_approval_amount"]
    rows = M.merged_loans(loans, columns=cols).where(F.col("lender").isNotNull())
    by_state = (rows.groupBy("lender", "project_state")
                .agg(F.count(F.lit(1)).alias("loans"),
                     F.sum("current_approval_amount").alias("dollars")))
    # Largest state: most dollars (NULL dollars last), then the smaller code.
    best = F.min(F.when(F.col("project_state").isNotNull(),
                        F.struct(F.col("dollars").isNull().alias("nodollars"),
                                 (-F.col("dollars")).alias("neg"),
                                 F.col("project_state").alias("state"),
                                 F.col("dollars").alias("dollars"))))
    per_lender = by_state.groupBy("lender").agg(
        F.sum("loans").cast("long").alias("loans"),
        F.sum("dollars").alias("dollars"),
        best.alias("_top"))
    total = per_lender.select(F.sum("dollars")).scalar()
    return per_lender.select(
        "lender", "loans", "dollars",
        F.try_divide(F.col("dollars"), total).alias("dollar_share"),
        F.col("_top.state").alias("top_state"),
        F.col("_top.dollars").alias("top_state_dollars"))


def forgiveness_rate_by_county(loans_by_county: DataFrame, bridge: DataFrame) -> DataFrame:
    """Share of approved dollars forgiven per census county, through the bridge."""
    joined = loans_by_county.join(bridge, ["state_name", "project_county_name"])
    out = joined.groupBy("area_fips", "census_county_name", "state_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("current_approval_amount").alias("current_approval_amount"),
        F.sum("forgiveness_amount").alias("forgiveness_amount"))
    return out.select("area_fips", "state_name", "census_county_name", "spellings",
                      "current_approval_amount", "forgiveness_amount",
                      F.try_divide(F.col("forgiveness_amount"), F.col("current_approval_amount"))
                      .alias("forgiveness_rate"))


def wage_growth_by_county(wages: DataFrame, industry: str = M.WAGE_INDUSTRY,
                          ownership: int = M.WAGE_OWNERSHIP) -> DataFrame:
    """Private payroll and employment of areas with figures for both 2019 and 2020, and their growth."""
    rows = wages.where((F.col("industry_code") == industry) & (F.col("own_code") == ownership)
                       & (F.col("qtr") == "A") & F.col("year").isin(2019, 2020))
    measures = (("wages", "total_annual_wages"), ("jobs", "annual_avg_emplvl"))
    sums = [F.sum(F.when(F.col("year") == year, F.col(column))).alias(f"{name}_{year}")
            for name, column in measures for year in (2019, 2020)]
    out = (rows.groupBy(K.fips_pad("area_fips").alias("area_fips"))
           .agg(F.count_distinct("year").alias("years"), *sums).where("years = 2").drop("years"))
    growth = [F.try_divide((F.col(f"{name}_2020") - F.col(f"{name}_2019")).cast("double"),
                           F.col(f"{name}_2019").cast("double")).alias(alias)
              for name, alias in (("wages", "wage_growth"), ("jobs", "job_growth"))]
    return out.select("*", *growth)


def sector_wages(wages: DataFrame) -> DataFrame:
    """Private 2019 wage rows of two-digit sectors, and of all industries together."""
    return wages.where((F.col("own_code") == M.WAGE_OWNERSHIP) & (F.col("year") == M.WAGE_YEAR)
                       & F.col("industry_code").rlike("^[0-9]{2}(-[0-9]{2})?$"))


def county_industry_mix(wages: DataFrame) -> DataFrame:
    """Each sector's share of an area's private 2019 payroll and jobs.

    Figures with a withheld part are NULL, as are shares of them or of nothing.
    """
    rows = sector_wages(wages)
    withheld = F.max(F.coalesce(F.col("disclosure_code") == "N", F.lit(False)))
    names = ("total_annual_wages", "annual_avg_emplvl")
    sums = (rows.groupBy(K.fips_pad("area_fips").alias("area_fips"), "industry_code")
            .agg(withheld.alias("withheld"), *[F.sum(c).alias(c) for c in names])
            .select("area_fips", "industry_code",
                    *[F.when(~F.col("withheld"), F.col(c)).alias(c) for c in names]))
    whole = (sums.where(F.col("industry_code") == M.WAGE_INDUSTRY)
             .select("area_fips", *[F.col(c).alias(f"all_{c}") for c in names]))
    shares = [F.try_divide(F.col(c).cast("double"), F.col(f"all_{c}").cast("double")).alias(alias)
              for c, alias in zip(names, ("wage_share", "job_share"))]
    sectors = sums.where(F.col("industry_code") != M.WAGE_INDUSTRY)
    return (sectors.join(whole, "area_fips", "left")
            .select("area_fips", "industry_code", *names, *shares))


def suppressed_wage_areas(wages: DataFrame, industry: str = M.WAGE_INDUSTRY,
                          ownership: int = M.WAGE_OWNERSHIP, year: int = M.WAGE_YEAR
                          ) -> DataFrame:
    """Rows dropped from county wages for no payroll, or kept there with undefined ratios."""
    rows = wages.where((F.col("industry_code") == F.lit(industry))
                       & (F.col("own_code") == ownership) & (F.col("year") == year))
    pay, jobs = F.col("total_annual_wages"), F.col("annual_avg_emplvl")
    status = (F.when(pay.isNull() | (pay <= 0), F.lit("dropped"))
              .when(jobs.isNull() | (jobs == 0), F.lit("no_jobs")))
    return (rows.select(K.fips_pad("area_fips").alias("area_fips"), status.alias("status"),
                        "total_annual_wages", "annual_avg_emplvl", "disclosure_code")
            .where(F.col("status").isNotNull()))


def wage_area_titles(county_wage_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """County wage summary with each area's published title, flagging missing titles."""
    t = titles.select("area_fips", "area_title").distinct()
    return (county_wage_rows.join(t, "area_fips", "left")
            .select("area_fips", "area_title", "total_annual_wages", "wages_per_job"))


# ---------------------------------------------------------------- loan files

def loaded_files(load_log: DataFrame | None, loans: DataFrame) -> DataFrame:
    """Files with a complete load in the log, their last successful load, and landing presence."""
    schema = "filename string, loaded_at timestamp, rows_loaded bigint, in_landing boolean"
    if load_log is None:
        return loans.sparkSession.createDataFrame([], schema)
    done = load_log.where(F.col("status") == "complete")
    last = (done.groupBy("filename")
            .agg(F.max_by(F.struct("loaded_at", "rows_loaded"),
                          F.struct("loaded_at", "rows_loaded")).alias("_l")))
    landed = loans.select("filename").distinct().withColumn("in_landing", F.lit(True))
    return (last.join(landed, "filename", "left")
            .select("filename", F.col("_l.loaded_at").alias("loaded_at"),
                    F.col("_l.rows_loaded").alias("rows_loaded"),
                    F.coalesce(F.col("in_landing"), F.lit(False)).alias("in_landing")))


def latest_loan_state(loans: DataFrame) -> DataFrame:
    """Current version of every loan: latest landed file, then greatest line."""
    return latest_per_key(loans, ["loan_number"], ["landed_at", "filename", "source_line"],
                          columns=list(LOAN_COLUMNS))


def borrower_key(name: Column | str) -> Column:
    """A borrower's name without regard to case, spaces and punctuation; letters of any script and accents stay."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]", "")


def repeat_borrowers(loans: DataFrame) -> DataFrame:
    """Borrowers with several loans in one county under the same name, written alike or not.

    Each loan counts once, as its latest file has it. Loans without a name of
    borrower, state or county are left out, as are names without any letter or digit.
    """
    return repeated_borrowers_of(latest_loan_state(loans))


def repeated_borrowers_of(latest: DataFrame) -> DataFrame:
    """As ``repeat_borrowers``, of loans that have one row each."""
    rows = latest.where(F.col("project_state").isNotNull())
    rows = rows.select("project_state", K.loan_name_key("project_state", "project_county_name").alias("county_key"),
                       borrower_key("borrower_name").alias("borrower_key"), "lender", "borrower_name",
                       "current_approval_amount")
    rows = rows.where(F.col("county_key").isNotNull() & (F.col("borrower_key") != ""))
    # Loans written alike with one lender are added up first; few borrowers have more than one such row.
    group = ["project_state", "county_key", "borrower_key"]
    alike = rows.groupBy(*group, "lender", "borrower_name").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("current_approval_amount").alias("amount"))
    return alike.groupBy(*group).agg(
        F.sum("loans").alias("loans"), F.count_distinct("lender").alias("lenders"),
        F.count_distinct("borrower_name").alias("spellings"),
        F.sum("amount").alias("current_approval_amount")).where("loans >= 2")


def loan_revisions(loans: DataFrame) -> DataFrame:
    """Loans present in two or more files, with first and last approved amounts."""
    cols = list(LOAN_KEY) + ["landed_at", "current_approval_amount"]
    rows = M.merged_loans(loans, columns=cols)
    version = F.struct("landed_at", "filename", "current_approval_amount")
    out = (rows.groupBy("loan_number")
           .agg(F.count(F.lit(1)).alias("files"), F.min(version).alias("_f"),
                F.max(version).alias("_l"))
           .where(F.col("files") >= 2))
    return out.select("loan_number", "files", F.col("_f.filename").alias("first_file"),
                      F.col("_l.filename").alias("last_file"),
                      F.col("_f.current_approval_amount").alias("first_amount"),
                      F.col("_l.current_approval_amount").alias("last_amount"))


def file_row_counts(loans: DataFrame) -> DataFrame:
    """Rows per landed file before and after merging, and its re-delivered copies.

    Loans and lines are counted in two steps each, so no row is copied and a
    file with many rows is counted by many tasks.
    """
    def distinct(column: str, alias: str) -> DataFrame:
        groups = loans.groupBy("filename", column).agg(F.count(F.lit(1)).alias("n"),
                                                       F.max("landed_at").alias("landed_at"))
        return groups.groupBy("filename").agg(F.count(column).alias(alias),
                                              F.sum("n").alias(f"{alias}_raw"),
                                              F.max("landed_at").alias(f"{alias}_at"))

    out = distinct("loan_number", "merged_rows").join(distinct("source_line", "lines"), "filename")
    return out.select("filename", F.col("lines_raw").alias("raw_rows"), "merged_rows",
                      (F.col("lines_raw") - F.col("lines")).alias("exact_copies"),
                      F.col("lines_at").alias("landed_at"))


def loan_approvals_by_month(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Approved loans of each state by month, with their median size and the running total.

    Loans without a readable date form one month without a name, which adds to
    no running total.
    """
    form = F.col("date_approved").rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    date = F.when(form, F.try_to_timestamp(F.col("date_approved"), F.lit("MM/dd/yyyy")))
    rows = latest_loan_state(loans).join(M.state_lookup(states),
                                         F.col("project_state") == F.col("stusab"))
    amount = "current_approval_amount"
    months = (rows.groupBy("state_name", F.date_format(date, "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("loans"), F.sum(amount).alias(amount),
                   F.median(amount).alias("median_amount")))
    # A few hundred months for each state: the window is small however many loans there are.
    so_far = (Window.partitionBy("state_name", F.col("month").isNull()).orderBy("month")
              .rowsBetween(Window.unboundedPreceding, 0))
    running = F.when(F.col("month").isNotNull(), F.sum(amount).over(so_far))
    return months.withColumn("running_amount", running)


def is_farm(naics_code: Column) -> Column:
    """Whether an industry code is of crop or animal production."""
    return F.coalesce(naics_code.rlike("^11[12]"), F.lit(False))


def farm_loans_by_lender(loans: DataFrame, states: DataFrame, population: DataFrame,
                         codes: DataFrame) -> DataFrame:
    """Farm loans of each lender, and how many went to urban counties.

    Farms do crop or animal production. Loans are first summed by lender and
    spelling, so that the county lookup sees no single loan.
    """
    farm = is_farm(F.col("naics_code"))
    amount = F.col("current_approval_amount")
    rows = latest_loan_state(loans).where(F.col("lender").isNotNull())
    sums = materialise(rows.groupBy("lender", "project_state", "project_county_name").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(farm).alias("farm"),
        F.sum(F.when(farm, amount)).alias("amount")))
    urban = M.county_urbanicity(codes).where(F.col("urbanicity") == "urban").select("area_fips")
    spellings = (M.bridge_for_spellings(sums, states, population)
                 .join(urban, "area_fips", "left_semi").join(M.state_lookup(states), "state_name")
                 .select(F.col("stusab").alias("project_state"), "project_county_name").distinct()
                 .withColumn("urban", F.lit(True)))
    sums = sums.join(spellings, ["project_state", "project_county_name"], "left")
    out = sums.groupBy("lender").agg(
        F.sum("loans").alias("loans"), F.sum("farm").alias("farm_loans"),
        F.coalesce(F.sum(F.when(F.col("urban"), F.col("farm"))), F.lit(0)).alias("urban_farm_loans"),
        F.sum("amount").alias("farm_amount"),
        F.sum(F.when(F.col("urban"), F.col("amount"))).alias("urban_farm_amount"))
    return out.select("lender", "loans", "farm_loans", "urban_farm_loans",
                      (F.col("farm_loans") / F.col("loans")).alias("farm_share"),
                      F.try_divide("urban_farm_loans", "farm_loans").alias("urban_farm_share"),
                      "farm_amount", "urban_farm_amount")


def replacement_char_report(loans: DataFrame) -> DataFrame:
    """Merged loan rows per file whose text holds the replacement character."""
    text_cols = ["borrower_name", "project_county_name", "lender"]
    rows = M.merged_loans(loans, columns=list(LOAN_KEY) + text_cols)
    damaged = None
    for c in text_cols:
        hit = F.coalesce(F.contains(F.col(c), F.lit(REPLACEMENT_CHAR)), F.lit(False))
        damaged = hit if damaged is None else damaged | hit
    out = rows.groupBy("filename").agg(F.count_if(damaged).alias("damaged_rows"),
                                       F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("damaged_rows") > 0)


# ---------------------------------------------------------------- profiling

def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs (NaN included), blank text and distinct values.

    NULL and blank counts come from one aggregation per table. Each column's
    distinct values are counted by its own two-stage aggregation, which reads
    only that column and combines map-side, instead of copying every row once
    per column as a multi-column distinct count would.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, field in enumerate(fields):
            c = F.col(f"`{field.name}`")
            is_null = c.isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                is_null = is_null | F.isnan(c)
            aggs.append(F.count_if(is_null).alias(f"n{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count_if(F.regexp_like(c, F.lit("^\\s*$"))).alias(f"b{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
        totals = df.agg(*aggs)
        stack = ", ".join(f"'{f.name}', n{i}, b{i}" for i, f in enumerate(fields))
        counted = totals.select(
            F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
            F.expr(f"stack({len(fields)}, {stack}) AS (column_name, nulls, blanks)"))
        distinct = None
        for field in fields:
            c = F.col(f"`{field.name}`")
            if isinstance(field.dataType, T.StringType):
                c = F.sha2(c, 256)  # texts may be whole documents: only digests are shuffled
            elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(~F.isnan(c), c)
            one = (df.select(c.alias("v")).where(F.col("v").isNotNull()).distinct()
                   .agg(F.count(F.lit(1)).alias("distinct_values"))
                   .select(F.lit(field.name).alias("column_name"), "distinct_values"))
            distinct = one if distinct is None else distinct.unionByName(one)
        parts.append(counted.join(distinct, "column_name", "left")
                     .fillna(0, subset=["distinct_values"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("long"),
                      F.col("nulls").cast("long"), F.col("blanks").cast("long"),
                      F.col("distinct_values").cast("long"))
