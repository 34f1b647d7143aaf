"""Bronze loads: each source table with its own write mode.

Reference tables are replaced; the rural-urban codes without repeated copies.
Loans and wages are gathered: every loan file and wage archive is stored as it
came, under its own name, and rows that share a key are resolved on read. A load
therefore costs what the new files hold, and running it again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countylens.operators.merge import latest_per_key
from countylens.plans.lake import BRONZE, META, Lake
from countylens.plans.models import merged_loans
from countylens.session import materialise
from countylens.sources import archives as A
from countylens.sources.files import (NULL_TOKENS, cast_to_schema, list_files, literal_path,
                                      normalize_columns, null_tokens_to_null, scan_csv,
                                      scan_csv_by_header, scan_delimited)
from countylens.tables import (AREA_TITLE_SCHEMA, LOAD_LOG_SCHEMA, LOAN_COLUMNS, LOAN_KEY,
                               LOAN_SCHEMA, POPULATION_SCHEMA, RURAL_URBAN_SCHEMA, STATE_SCHEMA,
                               VOTES_SCHEMA, WAGE_KEY, WAGE_SCHEMA)

log = logging.getLogger(__name__)

# The seven bronze tables, as named in the bronze layer.
LOANS_TABLE = "paycheck_protection_loans"
STATES_TABLE = "state_crosswalk"
CENSUS_TABLE = "census_2019_estimates"
ELECTIONS_TABLE = "county_election_results"
AREA_CODES_TABLE = "qcew_area_codes"
WAGES_TABLE = "qcew_annual_average"
RURAL_URBAN_TABLE = "rural_urban_2013_codes"
BRONZE_TABLES = (LOANS_TABLE, STATES_TABLE, CENSUS_TABLE, ELECTIONS_TABLE, AREA_CODES_TABLE,
                 WAGES_TABLE, RURAL_URBAN_TABLE)
LOAD_LOG_TABLE = "loan_load_log"
ARCHIVE_LOG_TABLE = "wage_archive_log"
MEMBER_ERRORS_TABLE = "wage_member_errors"

COMPLETE, STARTED, FAILED = "complete", "started", "failed"


def _source(spark: SparkSession, source, sep: str = ",", null_tokens=NULL_TOKENS) -> DataFrame:
    """A DataFrame as given, or headed delimited text read from a path."""
    if isinstance(source, DataFrame):
        return null_tokens_to_null(normalize_columns(source), null_tokens)
    return scan_csv(spark, source, sep=sep, null_tokens=null_tokens)


def _replace(lake: Lake, source: DataFrame, schema, name: str) -> DataFrame:
    lake.replace(cast_to_schema(source, schema), BRONZE, name)
    return lake.read(BRONZE, name, schema)


def load_state_crosswalk(spark: SparkSession, source, lake: Lake) -> DataFrame:
    """Replace the state crosswalk from pipe-separated text (or a DataFrame)."""
    df = (scan_delimited(spark, source, sep="|") if isinstance(source, str)
          else normalize_columns(source))
    return _replace(lake, df, STATE_SCHEMA, STATES_TABLE)


def load_census_estimates(spark: SparkSession, source, lake: Lake) -> DataFrame:
    """Replace the census population table; missing-value tokens become NULL."""
    return _replace(lake, _source(spark, source), POPULATION_SCHEMA, CENSUS_TABLE)


def load_election_results(spark: SparkSession, source, lake: Lake) -> DataFrame:
    """Replace the county election table; county codes stay text as given."""
    # Only empty fields are missing: a code written 'NA' stays text and is repaired later.
    df = _source(spark, source, null_tokens=("",))
    return _replace(lake, df, VOTES_SCHEMA, ELECTIONS_TABLE)


def load_area_titles(spark: SparkSession, source, lake: Lake) -> DataFrame:
    """Replace the wage-area title table."""
    return _replace(lake, _source(spark, source), AREA_TITLE_SCHEMA, AREA_CODES_TABLE)


def load_rural_urban_codes(spark: SparkSession, source, lake: Lake) -> DataFrame:
    """Replace the rural-urban code table, exact copies counted once."""
    df = cast_to_schema(_source(spark, source), RURAL_URBAN_SCHEMA).distinct()
    lake.replace(df, BRONZE, RURAL_URBAN_TABLE)
    return lake.read(BRONZE, RURAL_URBAN_TABLE, RURAL_URBAN_SCHEMA)


# ---------------------------------------------------------------- wages

# Provenance kept beside each stored wage row: the archive, member and line it came
# from (NULL for rows loaded before any archive). Later sources win a key.
WAGE_PROVENANCE = ("source_archive", "source_member", "source_line")
PROVENANCE_SCHEMA = T.StructType([T.StructField("source_archive", T.StringType()),
                                  T.StructField("source_member", T.StringType()),
                                  T.StructField("source_line", T.LongType())])
# The source under which an already loaded wage table is kept.
SEED = "earlier loads"


def seed_wages(lake: Lake, wages: DataFrame) -> None:
    """Store an already loaded wage table as part of the bronze wage table; any archive beats it."""
    columns = T.StructType([*WAGE_SCHEMA, *PROVENANCE_SCHEMA])
    lake.load(cast_to_schema(cast_to_schema(wages, WAGE_SCHEMA), columns), BRONZE, WAGES_TABLE,
              F.lit(SEED))


def store_wage_members(lake: Lake, members: DataFrame, part: Column | None = None) -> None:
    """Parse the members of wage archives, and store their rows and failures by archive.

    ``part`` tells apart the parts of an archive that arrives in several.
    """
    # Members are split into header and lines once; errors and rows both read that.
    keep = [] if part is None else [part.alias("_of")]
    staged = materialise(A.split_members(members.select("*", *keep)))
    part = None if part is None else F.col("_of")
    errors = staged.where(F.col("_reason").isNotNull())
    lake.load(errors.select("archive", "member", F.col("_reason").alias("reason"), *(["_of"] if keep else [])),
              META, MEMBER_ERRORS_TABLE, F.col("archive"), part)
    # Columns that no earlier archive had widen the stored table; they are kept as text.
    columns = [*WAGE_SCHEMA.names, *A.new_columns(staged)]
    parsed = A.staged_rows(staged, with_line=True, extra_columns=columns[len(WAGE_SCHEMA):],
                           keep=["_of"] if keep else [])
    rows = parsed.select(*[F.col(f"`{c}`") for c in columns], F.col("archive").alias("source_archive"),
                         F.col("member").alias("source_member"), "source_line", *(["_of"] if keep else []))
    lake.load(rows, BRONZE, WAGES_TABLE, F.col("source_archive"), part)


def read_bronze_wages(lake: Lake, all_columns: bool = False) -> DataFrame:
    """The wage table, one row per key: the line of the greatest (archive, member, line).

    Columns that only archives brought are included with ``all_columns``.
    """
    schema = None if all_columns else T.StructType([*WAGE_SCHEMA, *PROVENANCE_SCHEMA])
    rows = lake.read(BRONZE, WAGES_TABLE, schema)
    return latest_per_key(rows, WAGE_KEY, WAGE_PROVENANCE,
                          columns=[c for c in rows.columns if c not in WAGE_PROVENANCE])


def load_wage_archives(spark: SparkSession, members: DataFrame, lake: Lake) -> DataFrame:
    """Parse area members of new archives and merge their rows on the five-column key.

    Failing members are recorded and skipped; among parsed rows with the same
    key, the greater (archive, member) wins. Returns the merged wage table.
    """
    store_wage_members(lake, members)
    return read_bronze_wages(lake)


def load_wage_files(spark: SparkSession, path: str, lake: Lake) -> DataFrame:
    """Load the ZIP archives under ``path`` that the lake has not loaded into the wage table.

    An archive is logged complete, with its number of rows, once they are
    stored; one whose load stopped is loaded again. Returns the merged table
    with every column that an archive brought.
    """
    new = _new_files(spark, path, "*.zip", lake, ARCHIVE_LOG_TABLE)
    if new:
        paths = [literal_path(path) for path in new.values()]
        store_wage_members(lake, A.expand_archives(spark, paths, member_pattern=A.AREA_CODE_PATTERN))
        stored = lake.read(BRONZE, WAGES_TABLE, PROVENANCE_SCHEMA, sources=list(new))
        _log_complete(lake, list(new), stored.withColumn("filename", F.col("source_archive")), ARCHIVE_LOG_TABLE)
    return read_bronze_wages(lake, all_columns=True)


# ---------------------------------------------------------------- loans

def read_load_log(lake: Lake, table: str = LOAD_LOG_TABLE) -> DataFrame:
    return lake.read(META, table, LOAD_LOG_SCHEMA)


def seed_load_log(lake: Lake, log_rows: DataFrame) -> None:
    """Start the lake's load log from an existing log, if the lake has none."""
    if not lake.exists(META, LOAD_LOG_TABLE):
        lake.append(cast_to_schema(log_rows, LOAD_LOG_SCHEMA), META, LOAD_LOG_TABLE)


def completed_files(log_rows: DataFrame) -> DataFrame:
    """Filenames with at least one 'complete' attempt."""
    return log_rows.where(F.col("status") == COMPLETE).select("filename").distinct()


def _new_files(spark: SparkSession, path: str, glob: str, lake: Lake, table: str) -> dict[str, str]:
    """Names and paths of the files that the log does not show as complete.

    Spark's readers take a list of paths, so these reach the driver.
    """
    done = completed_files(read_load_log(lake, table))
    new = list_files(spark, path, glob).join(done, "filename", "left_anti")
    return {r["filename"]: r["path"] for r in new.collect()}


def _log(lake: Lake, files: DataFrame, status: str, table: str) -> None:
    """Log one attempt per row of ``files`` (filename, rows_loaded)."""
    rows = files.select("filename", F.lit(dt.datetime.now(dt.timezone.utc)).alias("loaded_at"),
                        F.lit(status).alias("status"), "rows_loaded")
    lake.append(cast_to_schema(rows, LOAD_LOG_SCHEMA).coalesce(1), META, table)


def _log_complete(lake: Lake, names: list[str], stored: DataFrame, table: str) -> None:
    """Log files as complete with their number of rows in ``stored``; a file without rows counts 0."""
    files = lake.spark.createDataFrame([(n,) for n in names], "filename string")
    counts = stored.groupBy("filename").agg(F.count(F.lit(1)).alias("rows_loaded"))
    _log(lake, files.join(counts, "filename", "left").fillna(0, ["rows_loaded"]), COMPLETE, table)


def read_bronze_loans(lake: Lake) -> DataFrame:
    """The loan table, one row per (loan_number, filename): the last line."""
    return merged_loans(lake.read(BRONZE, LOANS_TABLE, LOAN_SCHEMA), columns=list(LOAN_COLUMNS))


def load_new_loan_files(spark: SparkSession, landed: DataFrame, lake: Lake) -> DataFrame:
    """Load the files of ``landed`` that the log does not show as complete.

    Each new file is stored in a partition of its own and only then logged
    'complete' with its merged row count. A file whose last attempt stopped
    ('started' or 'failed') is loaded again whole, so none is ever partly
    present after a rerun. Returns the newly loaded rows, merged.
    """
    done = completed_files(read_load_log(lake))
    new = landed.select("filename").distinct().join(done, "filename", "left_anti")
    # One name per new file reaches the driver, so that the scan skips all other files' rows.
    names = [r["filename"] for r in new.collect()]
    if not names:
        return spark.createDataFrame([], LOAN_SCHEMA)
    return _store_loan_files(landed.where(F.col("filename").isin(names)).select(*LOAN_COLUMNS), names, lake)


def _store_loan_files(rows: DataFrame, names: list[str], lake: Lake, together: bool = False) -> DataFrame:
    """Store the rows of the named files, logging each file before and after; ``together`` as for ``Lake.load``."""
    started = lake.spark.createDataFrame([(n, None) for n in names], "filename string, rows_loaded long")
    _log(lake, started, STARTED, LOAD_LOG_TABLE)
    lake.load(rows, BRONZE, LOANS_TABLE, F.col("filename"), together=together)
    stored = merged_loans(lake.read(BRONZE, LOANS_TABLE, LOAN_SCHEMA, sources=names), columns=list(LOAN_COLUMNS))
    _log_complete(lake, names, stored, LOAD_LOG_TABLE)
    return stored


def load_loan_files(spark: SparkSession, path: str, lake: Lake) -> DataFrame:
    """Load the CSV files under ``path`` that the lake's log does not show as complete.

    Headers may differ between files: columns align by name, and one that no
    earlier file had widens the stored table. Invalid bytes become U+FFFD.
    Returns the merged table with all its columns.
    """
    new = _new_files(spark, path, "*.csv", lake, LOAD_LOG_TABLE)
    if new:
        rows = scan_csv_by_header(spark, list(new.values()), schema=LOAN_SCHEMA, multi_line=True)
        _store_loan_files(rows, list(new), lake, together=True)
    if not lake.exists(BRONZE, LOANS_TABLE):
        return read_bronze_loans(lake)
    return merged_loans(lake.read(BRONZE, LOANS_TABLE))


def load_bronze(spark: SparkSession, sources: dict, lake: Lake) -> DataFrame:
    """Load all seven bronze tables, each with its write mode; rows per table.

    The lake keeps load logs, so loading again takes only loan files and wage
    archives that are new; ``wage_annual`` starts the wage table of a lake that
    has none. ``sources`` maps source names (as the landed tables are named) to
    DataFrames or paths: relief_loans (CSV files), wage_members (ZIP archives),
    state_codes, county_population, county_votes, wage_annual,
    rural_urban_codes, area_titles.
    """
    loans, members = sources["relief_loans"], sources["wage_members"]
    if isinstance(loans, DataFrame):
        load_new_loan_files(spark, loans, lake)
    else:
        load_loan_files(spark, loans, lake)
    load_state_crosswalk(spark, sources["state_codes"], lake)
    load_census_estimates(spark, sources["county_population"], lake)
    load_election_results(spark, sources["county_votes"], lake)
    load_area_titles(spark, sources["area_titles"], lake)
    if not lake.exists(BRONZE, WAGES_TABLE):
        seed_wages(lake, _source(spark, sources["wage_annual"]))
    if isinstance(members, DataFrame):
        load_wage_archives(spark, members, lake)
    else:
        load_wage_files(spark, members, lake)
    load_rural_urban_codes(spark, sources["rural_urban_codes"], lake)
    if lake.exists(BRONZE, LOANS_TABLE):
        lake.publish_latest(BRONZE, LOANS_TABLE, LOAN_KEY, ["source_line"])
    lake.publish_latest(BRONZE, WAGES_TABLE, WAGE_KEY, WAGE_PROVENANCE)
    return bronze_counts(lake)


def bronze_counts(lake: Lake) -> DataFrame:
    """Rows of each bronze table, those of gathered tables merged."""
    merged = {LOANS_TABLE: read_bronze_loans, WAGES_TABLE: read_bronze_wages}
    parts = [(merged[t](lake) if t in merged else lake.read(BRONZE, t)).groupBy()
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), F.col("rows").cast("long"))
             for t in BRONZE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
