"""Names and schemas of the landed tables, and a reader for a folder of them.

A landed folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns are already snake_case. Declared schemas are used when sources arrive
as text, so that codes keep their leading zeros and numbers are cast exactly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOANS = "relief_loans"
LOAD_LOG = "loan_load_log"
CATALOGUE = "catalogue_pages"
STATES = "state_codes"
POPULATION = "county_population"
VOTES = "county_votes"
WAGES = "wage_annual"
WAGE_MEMBERS = "wage_members"
RURAL_URBAN = "rural_urban_codes"
AREA_TITLES = "area_titles"

LANDED_TABLES = (LOANS, LOAD_LOG, CATALOGUE, STATES, POPULATION, VOTES, WAGES,
                 WAGE_MEMBERS, RURAL_URBAN, AREA_TITLES)

# Loan lines as landed: merge key (loan_number, filename), line order source_line.
LOAN_SCHEMA = T.StructType([
    T.StructField("loan_number", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("source_line", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("date_approved", T.StringType()),
    T.StructField("borrower_name", T.StringType()),
    T.StructField("borrower_state", T.StringType()),
    T.StructField("project_state", T.StringType()),
    T.StructField("project_county_name", T.StringType()),
    T.StructField("naics_code", T.StringType()),
    T.StructField("jobs_reported", T.LongType()),
    T.StructField("lender", T.StringType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("initial_approval_amount", T.DoubleType()),
    T.StructField("current_approval_amount", T.DoubleType()),
    T.StructField("payroll_proceed", T.DoubleType()),
    T.StructField("forgiveness_amount", T.DoubleType()),
])
LOAN_COLUMNS = tuple(f.name for f in LOAN_SCHEMA.fields)
LOAN_KEY = ("loan_number", "filename")

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("state", T.LongType()),
    T.StructField("stusab", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("statens", T.StringType()),
])

_GROUPS = ("wa", "ba", "ia", "aa", "na", "tom", "h")
POPULATION_SCHEMA = T.StructType(
    [T.StructField("sumlev", T.StringType()),
     T.StructField("state", T.LongType()),
     T.StructField("county", T.LongType()),
     T.StructField("stname", T.StringType()),
     T.StructField("ctyname", T.StringType()),
     T.StructField("year", T.LongType()),
     T.StructField("agegrp", T.LongType()),
     T.StructField("tot_pop", T.LongType())]
    + [T.StructField(f"{g}_{s}", T.LongType()) for g in _GROUPS for s in ("male", "female")]
)

VOTES_SCHEMA = T.StructType([
    T.StructField("year", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_po", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("county_fips", T.StringType()),
    T.StructField("office", T.StringType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("candidatevotes", T.LongType()),
    T.StructField("totalvotes", T.LongType()),
    T.StructField("mode", T.StringType()),
])

WAGE_SCHEMA = T.StructType([
    T.StructField("area_fips", T.StringType()),
    T.StructField("own_code", T.LongType()),
    T.StructField("industry_code", T.StringType()),
    T.StructField("agglvl_code", T.LongType()),
    T.StructField("size_code", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("qtr", T.StringType()),
    T.StructField("disclosure_code", T.StringType()),
    T.StructField("annual_avg_estabs", T.LongType()),
    T.StructField("annual_avg_emplvl", T.LongType()),
    T.StructField("total_annual_wages", T.LongType()),
    T.StructField("taxable_annual_wages", T.LongType()),
    T.StructField("annual_avg_wkly_wage", T.LongType()),
    T.StructField("avg_annual_pay", T.LongType()),
    T.StructField("oty_annual_avg_emplvl_chg", T.LongType()),
    T.StructField("oty_total_annual_wages_chg", T.LongType()),
    T.StructField("lq_annual_avg_emplvl", T.DoubleType()),
])
WAGE_KEY = ("area_fips", "own_code", "industry_code", "year", "qtr")

RURAL_URBAN_SCHEMA = T.StructType([
    T.StructField("fips", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("population_2010", T.LongType()),
    T.StructField("rucc_2013", T.LongType()),
    T.StructField("description", T.StringType()),
])

AREA_TITLE_SCHEMA = T.StructType([
    T.StructField("area_fips", T.StringType()),
    T.StructField("area_title", T.StringType()),
])

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("body", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Landed:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def optional(self, name: str, schema: T.StructType) -> DataFrame:
        """The table if it was landed, else an empty table with ``schema``."""
        try:
            df = read_table(self.spark, self.folder, name)
            df.schema
            return df
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
