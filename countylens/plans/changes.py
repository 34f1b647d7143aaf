"""County loan totals kept per loan file, so that a refresh costs what the new files hold.

A small table has the totals of each file by spelling, in a partition per file.
County totals are sums over it, and so are the spellings that the bridge maps;
the loans of earlier files are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countylens.plans import bronze as B
from countylens.plans import layers as L
from countylens.plans import models as M
from countylens.plans.lake import BRONZE, SILVER, Lake
from countylens.session import materialise
from countylens.tables import LOAN_SCHEMA

FILE_TOTALS_TABLE = "county_loan_file_totals"
SPELLING_KEY = ("filename", "project_state", "project_county_name")
FILE_TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SPELLING_KEY]
    + [T.StructField(c, T.DoubleType()) for c in M.AMOUNT_COLUMNS] + [T.StructField("loans", T.LongType())])


def store_file_totals(lake: Lake, names: Sequence[str]) -> None:
    """Total the merged loans of the named files by spelling, in place of their earlier totals."""
    lines = M.merged_loans(lake.read(BRONZE, B.LOANS_TABLE, LOAN_SCHEMA, sources=names),
                           columns=[*SPELLING_KEY, *M.AMOUNT_COLUMNS])
    # Lines without a county name are totalled too, so that every file has rows to replace.
    totals = lines.groupBy(*SPELLING_KEY).agg(
        *[F.sum(c).alias(c) for c in M.AMOUNT_COLUMNS], F.count(F.lit(1)).alias("loans"))
    lake.load(totals, SILVER, FILE_TOTALS_TABLE, F.col("filename"))


def read_spelling_totals(lake: Lake) -> DataFrame:
    """Sums over all files by spelling, as ``models.spelling_totals`` gives them for all loans."""
    rows = lake.read(SILVER, FILE_TOTALS_TABLE, FILE_TOTALS_SCHEMA).where("project_county_name IS NOT NULL")
    return rows.groupBy("project_state", "project_county_name").agg(
        *[F.sum(c).alias(c) for c in M.AMOUNT_COLUMNS])


def _gold_rows(lake: Lake) -> DataFrame:
    """Rows of the gold view with the spelling whose loans each one counts; stored, as the tables change."""
    stored = {role: lake.read(*table) for role, table in L.FEATURE_INPUTS.items()}
    stored["loans_by_county"] = stored.pop("loans")
    return materialise(M.county_features(**stored, with_keys=True).select(
        "state", "county", "project_county_name", "ppp_loan_amount"))


def refresh_counties(lake: Lake, landed: DataFrame, states: DataFrame, population: DataFrame,
                     wages: DataFrame, votes: DataFrame, codes: DataFrame) -> DataFrame:
    """Bring the gold view up to date from the loan files that are new, and report the counties they touch.

    One row per (state, county) that a loan of a new file counts in:
    ``new_loans``, and the county's rows and loan dollars before and after. If an
    earlier refresh stopped after loading a file, that file counts as new. The
    models of other sources are built by the first refresh of a lake and stay;
    ``layers.refresh_layers`` builds them anew.
    """
    spark = lake.spark
    first = not lake.exists(*L.FEATURE_INPUTS["loans"])
    if first:
        for name, df in ((L.CENSUS_MODEL, M.county_census(population)), (L.WAGES_MODEL, M.county_wages(wages)),
                         (L.ELECTIONS_MODEL, M.county_elections(votes)),
                         (L.URBANICITY_MODEL, M.county_urbanicity(codes))):
            L.store_model(lake, SILVER, name, df)
    before = None if first else _gold_rows(lake)

    B.load_new_loan_files(spark, landed, lake)
    totalled = lake.read(SILVER, FILE_TOTALS_TABLE, FILE_TOTALS_SCHEMA).select("filename").distinct()
    new = B.completed_files(B.read_load_log(lake)).join(totalled, "filename", "left_anti")
    names = [r["filename"] for r in new.collect()]
    if names:
        store_file_totals(lake, names)
    if names or first:
        totals = materialise(read_spelling_totals(lake))
        L.store_model(lake, SILVER, L.LOANS_MODEL, M.county_loans_from_totals(totals, states))
        L.store_model(lake, BRONZE, L.BRIDGE_MODEL, M.bridge_for_spellings(totals, states, population))
    L.publish_features(lake)
    after = _gold_rows(lake)
    before = after.limit(0) if before is None else before

    fresh = lake.read(SILVER, FILE_TOTALS_TABLE, FILE_TOTALS_SCHEMA, sources=names)
    fresh = fresh.join(M.state_lookup(states), F.col("project_state") == F.col("stusab"))
    fresh = fresh.groupBy(F.col("state_name").alias("state"), "project_county_name").agg(F.sum("loans").alias("loans"))
    county = ["state", "county"]
    fed = after.select(*county, "project_county_name").distinct().join(fresh, ["state", "project_county_name"])
    fed = fed.groupBy(*county).agg(F.sum("loans").alias("new_loans"))

    def sums(rows: DataFrame, when: str) -> DataFrame:
        return rows.groupBy(*county).agg(F.count(F.lit(1)).alias(f"rows_{when}"),
                                         F.sum("ppp_loan_amount").alias(f"amount_{when}"))

    return (fed.join(sums(before, "before"), county, "left").join(sums(after, "after"), county)
            .select(*county, "new_loans", F.coalesce("rows_before", F.lit(0).cast("long")).alias("rows_before"),
                    "rows_after", "amount_before", "amount_after"))
