"""What becomes of every landed loan line on its way to the regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.plans import models as M
from countylens.plans.lake import SILVER, Lake
from countylens.plans.regression import fitted_rows
from countylens.session import materialise
from countylens.tables import LOAN_KEY

UNUSED_TABLE = "unused_loan_lines"
REPEATED, NO_NAME, TERRITORY, USED = "repeated_line", "no_county_name", "territory", "used"
UNKNOWN_STATE, NO_MATCH, INCOMPLETE = "unknown_state", "no_census_match", "incomplete"
SPELLING = ("project_state", "project_county_name")


def _first(*cases: tuple[Column, str]) -> Column:
    """The label of the first case that holds."""
    out = None
    for holds, label in cases:
        out = F.when(holds, F.lit(label)) if out is None else out.when(holds, F.lit(label))
    return out


def spelling_outcomes(loans: DataFrame, states: DataFrame, population: DataFrame, wages: DataFrame,
                      votes: DataFrame, codes: DataFrame) -> DataFrame:
    """How far the loans of each county spelling come: (project_state, project_county_name, outcome).

    A spelling is lost to the first table that lacks all counties it has left.
    """
    totals = materialise(M.spelling_totals(loans))
    by_state = M.state_lookup(states).select(F.col("stusab").alias("project_state"), "state_name")
    bridge = materialise(M.bridge_for_spellings(totals, states, population))
    inputs = {"no_population": M.county_census(population), "no_wages": M.county_wages(wages),
              "no_votes": M.county_elections(votes), "no_urbanicity": M.county_urbanicity(codes)}
    areas = bridge.select("state_name", "project_county_name", "area_fips").distinct()
    for missing, rows in inputs.items():
        known = rows.select("area_fips").distinct().withColumn(missing, F.lit(False))
        areas = areas.join(known, "area_fips", "left").fillna(True, [missing])
    # Each county is struck by the first table that lacks it; the last one struck tells where the spelling ends.
    struck = F.coalesce(*[F.when(F.col(name), F.lit(i)) for i, name in enumerate(inputs)], F.lit(len(inputs)))
    reached = areas.groupBy("state_name", "project_county_name").agg(F.max(struck).alias("reached"))
    features = M.county_features(M.county_loans_from_totals(totals, states), bridge, *inputs.values(), with_keys=True)
    fitted = fitted_rows(features).select(F.col("state").alias("state_name"), "project_county_name").distinct()
    outcome = _first((F.col("reached").isNull(), NO_MATCH),
                     *[(F.col("reached") == i, name) for i, name in enumerate(inputs)],
                     (F.col("fitted").isNull(), INCOMPLETE), (F.lit(True), USED))
    return (totals.select(*SPELLING).join(by_state, "project_state")
            .join(reached, ["state_name", "project_county_name"], "left")
            .join(fitted.withColumn("fitted", F.lit(True)), ["state_name", "project_county_name"], "left")
            .select(*SPELLING, outcome.alias("outcome")))


def reconcile_loans(lake: Lake, loans: DataFrame, states: DataFrame, population: DataFrame,
                    wages: DataFrame, votes: DataFrame, codes: DataFrame) -> DataFrame:
    """Lines and dollars of each loan file by what becomes of them.

    Lines that do not reach the regression are stored with their reason in the
    silver table ``unused_loan_lines``.
    """
    ends = materialise(spelling_outcomes(loans, states, population, wages, votes, codes))
    known = M.state_lookup(states).select(F.col("stusab").alias("_state")).distinct()
    order = Window.partitionBy(*LOAN_KEY).orderBy(F.desc("source_line"))
    lines = loans.withColumn("_nth", F.row_number().over(order))
    lines = lines.join(known, F.col("project_state") == F.col("_state"), "left")
    lines = lines.join(ends.withColumnRenamed("outcome", "_end"), list(SPELLING), "left")
    early = _first((F.col("_nth") > 1, REPEATED), (F.col("_state").isNull(), UNKNOWN_STATE),
                   (F.col("project_county_name").isNull(), NO_NAME),
                   (F.col("project_state").isin(*M.BRIDGE_EXCLUDED_STATES), TERRITORY))
    lines = lines.select(*loans.columns, F.coalesce(early, "_end").alias("outcome"))
    lake.replace(lines.where(F.col("outcome") != USED), SILVER, UNUSED_TABLE)
    return lines.groupBy("filename", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("current_approval_amount").alias("current_approval_amount"))
