"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is a complete query over the landed tables registered as views
under their own names. Money sums are compared with a tolerance, since their
order of addition is free.
"""

from __future__ import annotations

# Loans reduced to one row per (loan_number, filename): the greatest source_line.
MERGED_LOANS = """
merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_number, filename
                                     ORDER BY source_line DESC) AS rn
        FROM relief_loans)
    WHERE rn = 1)"""

STATES = """
states AS (SELECT DISTINCT stusab, state_name FROM state_codes)"""


def _swap_first(text: str, words: tuple[str, ...], new: str, at_start: tuple[str, ...] = ()) -> str:
    """SQL that replaces the word found first in a text, in any case; some count only at its start."""
    found = [f"{{'at': instr(lower({text}), lower('{w}')), 'size': {len(w)}}}" for w in words]
    found += [f"{{'at': CAST(starts_with(lower({text}), lower('{w}')) AS BIGINT), 'size': {len(w)}}}"
              for w in at_start]
    first = f"list_min(list_filter([{', '.join(found)}], lambda hit: hit['at'] > 0))"
    return (f"coalesce(left({text}, {first}['at'] - 1) || '{new}' "
            f"|| substr({text}, {first}['at'] + {first}['size']), {text})")


def _plain(text: str) -> str:
    return f"lower(replace(replace(replace({text}, ' ', ''), '-', ''), '''', ''))"


# Corrected loan spellings, by state and name; '*' stands for any state.
CORRECTIONS = {"VA/BRISTOL": "BRISTOL city", "VA/RADFORD": "RADFORD city",
               "VA/EMPORIA": "EMPORIA city", "VA/SALEM": "SALEM city",
               "SD/PINE RIDGE": "OGLALA LAKOTA", "*/DONA ANA": "Doña Ana"}


def _loan_key(state: str, name: str) -> str:
    known = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in CORRECTIONS.items()) + "}"
    fixed = f"coalesce({known}[{state} || '/' || {name}], {known}['*/' || {name}], {name})"
    return _plain(_swap_first(fixed, (), "SAINT", at_start=("ST ", "SAINTE")))


def _census_key(name: str) -> str:
    kinds = (" County", " Parish", " City and Borough", " Borough", " Municipality", " Census Area")
    return _plain(_swap_first(_swap_first(name, kinds, ""), ("St. ", "Ste. "), "SAINT", at_start=("St ",)))


FIPS_REPAIR_SQL = """(CASE WHEN try_cast(trim({c}) AS DECIMAL(38, 10))
                 = floor(try_cast(trim({c}) AS DECIMAL(38, 10)))
      THEN (CASE WHEN length(CAST(CAST(try_cast(trim({c}) AS DECIMAL(38, 10)) AS HUGEINT) AS VARCHAR)) < 5
                 THEN lpad(CAST(CAST(try_cast(trim({c}) AS DECIMAL(38, 10)) AS HUGEINT) AS VARCHAR), 5, '0')
                 ELSE CAST(CAST(try_cast(trim({c}) AS DECIMAL(38, 10)) AS HUGEINT) AS VARCHAR) END)
      END)"""


def _repair(c: str) -> str:
    inner = FIPS_REPAIR_SQL.format(c=c)
    return f"(left({inner}, 2) || right({inner}, 3))"


LOAN_NAME_KEY = f"""
SELECT project_state, project_county_name,
       {_loan_key('project_state', 'project_county_name')} AS name_key
FROM (SELECT DISTINCT project_state, project_county_name FROM relief_loans
      WHERE project_county_name IS NOT NULL)
"""

CENSUS_NAME_KEY = f"""
SELECT ctyname, {_census_key('ctyname')} AS name_key
FROM (SELECT DISTINCT ctyname FROM county_population)
"""

FIPS_COMPOSE = """
SELECT state, county, lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0')
       AS area_fips
FROM (SELECT DISTINCT state, county FROM county_population)
"""

FIPS_PAD = """
SELECT fips, lpad(CAST(fips AS VARCHAR), 5, '0') AS area_fips
FROM (SELECT DISTINCT fips FROM rural_urban_codes)
"""

FIPS_REPAIR = f"""
SELECT county_fips, {_repair('county_fips')} AS area_fips
FROM (SELECT DISTINCT county_fips FROM county_votes WHERE county_fips IS NOT NULL)
"""

BRIDGE_CTE = f"""
spellings AS (
    SELECT DISTINCT s.state_name, l.project_county_name,
           {_loan_key('l.project_state', 'l.project_county_name')} AS name_key
    FROM (SELECT DISTINCT project_state, project_county_name FROM relief_loans
          WHERE project_county_name IS NOT NULL
            AND project_state NOT IN ('PR', 'MP', 'AE', 'VI', 'AS', 'GU')) l
    JOIN (SELECT DISTINCT stusab, state_name FROM state_codes) s ON l.project_state = s.stusab),
counties AS (
    SELECT DISTINCT stname, ctyname,
           lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS area_fips,
           {_census_key('ctyname')} AS name_key
    FROM county_population),
bridge AS (
    SELECT DISTINCT p.state_name, p.project_county_name, c.ctyname AS census_county_name,
           c.area_fips
    FROM spellings p JOIN counties c ON p.state_name = c.stname AND p.name_key = c.name_key)"""

COUNTY_BRIDGE = f"""
WITH {BRIDGE_CTE}
SELECT * FROM bridge
"""

COUNTY_LOANS_CTE = f"""{MERGED_LOANS},
{STATES},
county_loans AS (
    SELECT s.state_name, m.project_county_name,
           sum(m.initial_approval_amount) AS initial_approval_amount,
           sum(m.current_approval_amount) AS current_approval_amount,
           sum(m.payroll_proceed) AS payroll_proceed,
           sum(m.forgiveness_amount) AS forgiveness_amount
    FROM merged m JOIN states s ON m.project_state = s.stusab
    WHERE m.project_county_name IS NOT NULL
    GROUP BY s.state_name, m.project_county_name)"""

COUNTY_LOANS = f"""
WITH {COUNTY_LOANS_CTE}
SELECT * FROM county_loans
"""

CENSUS_CTE = """
census AS (
    SELECT lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS area_fips,
           tot_pop AS total_population,
           wa_male + wa_female AS white_population,
           ba_male + ba_female AS black_population,
           ia_male + ia_female AS native_american_population,
           aa_male + aa_female AS asian_population,
           na_male + na_female AS native_hawaiian_pacific_islander_population,
           tom_male + tom_female AS multi_ethnic_population,
           h_male + h_female AS hispanic_population
    FROM county_population WHERE year = 12 AND agegrp = 0)"""

COUNTY_CENSUS = f"""
WITH {CENSUS_CTE}
SELECT * FROM census
"""

WAGES_CTE = """
wages AS (
    SELECT lpad(area_fips, 5, '0') AS area_fips, total_annual_wages,
           CASE WHEN annual_avg_emplvl <> 0
                THEN CAST(oty_annual_avg_emplvl_chg AS DOUBLE) / annual_avg_emplvl END
               AS yoy_job_change_pct,
           CASE WHEN annual_avg_emplvl <> 0
                THEN sign(total_annual_wages) * sign(annual_avg_emplvl)
                     * ((abs(CAST(total_annual_wages AS HUGEINT)) * 200 + abs(annual_avg_emplvl))
                        // (2 * abs(annual_avg_emplvl))) / 100.0 END AS wages_per_job
    FROM wage_annual
    WHERE industry_code = '10' AND own_code = 5 AND year = 2019 AND total_annual_wages > 0)"""

COUNTY_WAGES = f"""
WITH {WAGES_CTE}
SELECT * FROM wages
"""

PIVOT_CTE = """
party_sums AS (
    SELECT county_fips, year,
           CAST(sum(candidatevotes) FILTER (WHERE party = 'REPUBLICAN') AS BIGINT) AS republican,
           CAST(sum(candidatevotes) FILTER (WHERE party = 'DEMOCRAT') AS BIGINT) AS democrat,
           CAST(sum(candidatevotes) FILTER (WHERE party = 'OTHER') AS BIGINT) AS other
    FROM county_votes {where}
    GROUP BY county_fips, year)"""

ELECTIONS_CTE = f"""{PIVOT_CTE.format(where='WHERE year = 2016')},
elections AS (
    SELECT {_repair('county_fips')} AS area_fips, year, republican, democrat, other,
           republican + democrat + other AS total, county_fips
    FROM party_sums)"""

COUNTY_ELECTIONS = f"""
WITH {ELECTIONS_CTE}
SELECT area_fips, year, republican, democrat, other, total FROM elections
"""

COUNTY_ELECTIONS_BY_YEAR = f"""
WITH {PIVOT_CTE.format(where='')}
SELECT {_repair('county_fips')} AS area_fips, county_fips, year, republican, democrat, other,
       republican + democrat + other AS total,
       CAST(republican AS DOUBLE) / nullif(republican + democrat + other, 0) AS republican_share
FROM party_sums
"""

URBANICITY_CTE = """
urbanicity AS (
    SELECT lpad(CAST(fips AS VARCHAR), 5, '0') AS area_fips,
           CASE WHEN rucc_2013 IN (1, 2, 3) THEN 'urban'
                WHEN rucc_2013 IN (4, 5, 6, 7) THEN 'suburban'
                WHEN rucc_2013 IN (8, 9) THEN 'rural' END AS urbanicity
    FROM (SELECT DISTINCT * FROM rural_urban_codes))"""

COUNTY_URBANICITY = f"""
WITH {URBANICITY_CTE}
SELECT * FROM urbanicity
"""

FEATURES_CTE = f"""{COUNTY_LOANS_CTE},
{BRIDGE_CTE},
{CENSUS_CTE},
{WAGES_CTE},
{ELECTIONS_CTE},
{URBANICITY_CTE},
county_facts AS (
    SELECT * EXCLUDE (year) FROM census JOIN wages USING (area_fips)
    JOIN elections USING (area_fips) JOIN urbanicity USING (area_fips)),
features AS (
    SELECT census_county_name AS county, state_name AS state, urbanicity,
           current_approval_amount AS ppp_loan_amount, total_annual_wages, yoy_job_change_pct,
           current_approval_amount / nullif(total_annual_wages, 0) AS wage_adjusted_ppp_loan_amount,
           white_population / nullif(total_population, 0) AS white_pop_share,
           black_population / nullif(total_population, 0) AS black_pop_share,
           asian_population / nullif(total_population, 0) AS asian_pop_share,
           (native_american_population + native_hawaiian_pacific_islander_population)
               / nullif(total_population, 0) AS native_pop_share,
           hispanic_population / nullif(total_population, 0) AS hispanic_share,
           republican / nullif(total, 0) AS trump_share
    FROM county_facts JOIN bridge USING (area_fips)
    JOIN county_loans USING (state_name, project_county_name))"""

COUNTY_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
"""

_DOUBLES = ("yoy_job_change_pct", "wage_adjusted_ppp_loan_amount", "white_pop_share",
            "black_pop_share", "asian_pop_share", "native_pop_share", "hispanic_share",
            "trump_share")
_COMPLETE = " AND ".join(["county IS NOT NULL", "state IS NOT NULL", "urbanicity IS NOT NULL"]
                         + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in _DOUBLES])
DESIGN_CTE = f"""{FEATURES_CTE},
design AS (
    SELECT county, state, urbanicity, {', '.join(_DOUBLES)} FROM features WHERE {_COMPLETE})"""

DESIGN_MATRIX = f"""
WITH {DESIGN_CTE}
SELECT * FROM design
"""

PREVIEW_ROWS = f"""
WITH {DESIGN_CTE}
SELECT * FROM design
ORDER BY state, county, urbanicity, {', '.join(_DOUBLES)}
LIMIT 5
"""

_FEATURE_COLS = ("county", "state", "urbanicity", "ppp_loan_amount", "total_annual_wages",
                 *_DOUBLES)


def _missing(c: str) -> str:
    if c in _DOUBLES or c == "ppp_loan_amount":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


COMPLETENESS_CHECK = f"""
WITH {FEATURES_CTE},
totals AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE {' OR '.join(_missing(c) for c in _FEATURE_COLS)}) AS bad
    FROM features)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT n FROM totals) AS rows, "
    f"(SELECT count(*) FROM features WHERE {_missing(c)}) AS missing, "
    f"(SELECT bad FROM totals) AS incomplete_rows"
    for c in _FEATURE_COLS)

TREATMENT_ENCODE = f"""
WITH {DESIGN_CTE}
SELECT county, state, urbanicity, 1.0 AS intercept,
       CASE WHEN urbanicity = 'rural' THEN 1.0 ELSE 0.0 END AS rural,
       CASE WHEN urbanicity = 'suburban' THEN 1.0 ELSE 0.0 END AS suburban
FROM design
"""

CORR_MATRIX = f"""
WITH {DESIGN_CTE},
numbered AS (SELECT row_number() OVER () AS rid, * FROM design),
long AS (UNPIVOT numbered ON {', '.join(_DOUBLES)} INTO NAME col VALUE val)
SELECT a.col AS col_a, b.col AS col_b,
       covar_samp(a.val, b.val) / nullif(stddev_samp(a.val) * stddev_samp(b.val), 0) AS r
FROM long a JOIN long b ON a.rid = b.rid
GROUP BY a.col, b.col
"""

DUPLICATE_FEATURE_KEYS = f"""
WITH {FEATURES_CTE}
SELECT state, county, count(*) AS rows, sum(ppp_loan_amount) AS ppp_loan_amount
FROM features GROUP BY state, county HAVING count(*) > 1
"""

WAGE_ADJUSTED_LOANS_BY_URBANICITY = f"""
WITH {FEATURES_CTE}
SELECT urbanicity, count(*) AS counties,
       sum(ppp_loan_amount) FILTER (WHERE total_annual_wages IS NOT NULL)
           / nullif(sum(total_annual_wages) FILTER (WHERE ppp_loan_amount IS NOT NULL), 0) AS pooled_ratio,
       avg(wage_adjusted_ppp_loan_amount) AS mean_ratio,
       median(wage_adjusted_ppp_loan_amount) AS median_ratio
FROM features WHERE urbanicity IS NOT NULL GROUP BY urbanicity
"""

TOP_COUNTIES_BY_WAGE_ADJUSTED_LOANS = f"""
WITH {FEATURES_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY wage_adjusted_ppp_loan_amount DESC,
                                 county, ppp_loan_amount DESC) AS rank
    FROM features WHERE wage_adjusted_ppp_loan_amount IS NOT NULL)
SELECT state, rank, county, wage_adjusted_ppp_loan_amount, ppp_loan_amount
FROM ranked WHERE rank <= 5
"""

ELECTION_KEY_COLLISIONS = f"""
WITH {ELECTIONS_CTE}
SELECT area_fips, count(*) AS rows, count(DISTINCT county_fips) AS stored_forms
FROM elections WHERE area_fips IS NOT NULL
GROUP BY area_fips HAVING count(*) > 1
"""

INCOMPLETE_VOTE_COUNTIES = f"""
WITH {ELECTIONS_CTE}
SELECT area_fips, county_fips,
       concat_ws(',', CASE WHEN republican IS NULL THEN 'REPUBLICAN' END,
                      CASE WHEN democrat IS NULL THEN 'DEMOCRAT' END,
                      CASE WHEN other IS NULL THEN 'OTHER' END) AS missing_parties
FROM elections WHERE total IS NULL
"""

BRIDGE_AMBIGUOUS_NAMES = f"""
WITH {BRIDGE_CTE}
SELECT state_name, project_county_name, count(DISTINCT area_fips) AS counties,
       string_agg(DISTINCT area_fips, ',' ORDER BY area_fips) AS area_fips_list
FROM bridge GROUP BY state_name, project_county_name
HAVING count(DISTINCT area_fips) >= 2
"""

_BRIDGE_LOANS_CTE = f"""{MERGED_LOANS},
{STATES},
{BRIDGE_CTE},
eligible AS (
    SELECT s.state_name, m.project_state, m.project_county_name, m.current_approval_amount
    FROM merged m JOIN states s ON m.project_state = s.stusab
    WHERE m.project_county_name IS NOT NULL
      AND m.project_state NOT IN ('PR', 'MP', 'AE', 'VI', 'AS', 'GU')),
matched AS (SELECT DISTINCT state_name, project_county_name FROM bridge)"""

COUNTY_MATCH_RATE_BY_STATE = f"""
WITH {_BRIDGE_LOANS_CTE},
per_name AS (
    SELECT e.state_name, e.project_county_name, count(*) AS loans,
           bool_or(m.project_county_name IS NOT NULL) AS is_matched
    FROM eligible e LEFT JOIN matched m
      ON e.state_name = m.state_name AND e.project_county_name = m.project_county_name
    GROUP BY e.state_name, e.project_county_name)
SELECT state_name, count(*) AS names, count(*) FILTER (WHERE is_matched) AS matched_names,
       CAST(sum(loans) AS BIGINT) AS loans,
       CAST(coalesce(sum(loans) FILTER (WHERE is_matched), 0) AS BIGINT) AS matched_loans,
       coalesce(sum(loans) FILTER (WHERE is_matched), 0) / sum(loans) AS matched_loan_share
FROM per_name GROUP BY state_name
"""

UNMATCHED_COUNTY_NAMES = f"""
WITH {_BRIDGE_LOANS_CTE},
reached AS (SELECT DISTINCT project_state, project_county_name
            FROM eligible JOIN matched USING (state_name, project_county_name))
SELECT project_state, project_county_name,
       {_loan_key('project_state', 'project_county_name')} AS name_key,
       count(*) AS loans, sum(current_approval_amount) AS current_approval_amount
FROM merged
WHERE project_county_name IS NOT NULL
  AND coalesce(project_state, '') NOT IN ('PR', 'MP', 'AE', 'VI', 'AS', 'GU')
  AND NOT EXISTS (SELECT 1 FROM reached WHERE reached.project_state = merged.project_state
                  AND reached.project_county_name = merged.project_county_name)
GROUP BY project_state, project_county_name
"""

UNKNOWN_STATE_LOANS = f"""
WITH {MERGED_LOANS}
SELECT project_state, count(*) AS loans, sum(current_approval_amount) AS current_approval_amount
FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.stusab = m.project_state)
GROUP BY project_state
"""

LOAN_TOTALS_BY_STATE = f"""
WITH {MERGED_LOANS},
{STATES}
SELECT s.state_name, count(*) AS loans, count(DISTINCT m.loan_number) AS distinct_loans,
       sum(m.current_approval_amount) AS current_approval_amount,
       sum(m.payroll_proceed) AS payroll_proceed, sum(m.forgiveness_amount) AS forgiveness_amount,
       count(m.forgiveness_amount) AS forgiven_loans
FROM merged m JOIN states s ON m.project_state = s.stusab
GROUP BY s.state_name
"""

LENDER_CONCENTRATION = f"""
WITH {MERGED_LOANS},
by_state AS (
    SELECT lender, project_state, count(*) AS loans, sum(current_approval_amount) AS dollars
    FROM merged WHERE lender IS NOT NULL GROUP BY lender, project_state),
per_lender AS (
    SELECT lender, CAST(sum(loans) AS BIGINT) AS loans, sum(dollars) AS dollars
    FROM by_state GROUP BY lender),
top AS (
    SELECT lender, project_state AS top_state, dollars AS top_state_dollars FROM (
        SELECT *, row_number() OVER (PARTITION BY lender
                                     ORDER BY dollars DESC NULLS LAST, project_state) AS rn
        FROM by_state WHERE project_state IS NOT NULL)
    WHERE rn = 1)
SELECT p.lender, p.loans, p.dollars,
       p.dollars / (SELECT sum(dollars) FROM per_lender) AS dollar_share,
       t.top_state, t.top_state_dollars
FROM per_lender p LEFT JOIN top t ON p.lender = t.lender
"""

FORGIVENESS_RATE_BY_COUNTY = f"""
WITH {COUNTY_LOANS_CTE},
{BRIDGE_CTE}
SELECT b.area_fips, b.state_name, b.census_county_name, count(*) AS spellings,
       sum(l.current_approval_amount) AS current_approval_amount,
       sum(l.forgiveness_amount) AS forgiveness_amount,
       sum(l.forgiveness_amount) / nullif(sum(l.current_approval_amount), 0) AS forgiveness_rate
FROM county_loans l JOIN bridge b
  ON l.state_name = b.state_name AND l.project_county_name = b.project_county_name
GROUP BY b.area_fips, b.census_county_name, b.state_name
"""

WAGE_GROWTH_BY_COUNTY = """
WITH sums AS (
    SELECT lpad(area_fips, 5, '0') AS area_fips, year,
           CAST(sum(total_annual_wages) AS BIGINT) AS wages, CAST(sum(annual_avg_emplvl) AS BIGINT) AS jobs
    FROM wage_annual WHERE industry_code = '10' AND own_code = 5 AND qtr = 'A' GROUP BY ALL)
SELECT area_fips, old.wages AS wages_2019, new.wages AS wages_2020, old.jobs AS jobs_2019,
       new.jobs AS jobs_2020, (new.wages - old.wages) / nullif(old.wages, 0) AS wage_growth,
       (new.jobs - old.jobs) / nullif(old.jobs, 0) AS job_growth
FROM (FROM sums WHERE year = 2019) old JOIN (FROM sums WHERE year = 2020) new USING (area_fips)
"""

SUPPRESSED_WAGE_AREAS = """
SELECT area_fips, status, total_annual_wages, annual_avg_emplvl, disclosure_code FROM (
    SELECT lpad(area_fips, 5, '0') AS area_fips,
           CASE WHEN total_annual_wages IS NULL OR total_annual_wages <= 0 THEN 'dropped'
                WHEN annual_avg_emplvl IS NULL OR annual_avg_emplvl = 0 THEN 'no_jobs' END
               AS status,
           total_annual_wages, annual_avg_emplvl, disclosure_code
    FROM wage_annual WHERE industry_code = '10' AND own_code = 5 AND year = 2019)
WHERE status IS NOT NULL
"""

WAGE_AREA_TITLES = f"""
WITH {WAGES_CTE}
SELECT w.area_fips, t.area_title, w.total_annual_wages, w.wages_per_job
FROM wages w LEFT JOIN (SELECT DISTINCT area_fips, area_title FROM area_titles) t
  ON w.area_fips = t.area_fips
"""

LOADED_FILES = """
WITH last AS (
    SELECT filename, loaded_at, rows_loaded FROM (
        SELECT *, row_number() OVER (PARTITION BY filename
                                     ORDER BY loaded_at DESC, rows_loaded DESC NULLS LAST) AS rn
        FROM loan_load_log WHERE status = 'complete')
    WHERE rn = 1)
SELECT l.filename, l.loaded_at, l.rows_loaded,
       EXISTS (SELECT 1 FROM relief_loans r WHERE r.filename = l.filename) AS in_landing
FROM last l
"""

LATEST_LOAN_STATE = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_number
                                 ORDER BY landed_at DESC, filename DESC, source_line DESC) AS rn
    FROM relief_loans)
WHERE rn = 1
"""

LOAN_REVISIONS = f"""
WITH {MERGED_LOANS},
ordered AS (
    SELECT loan_number, filename, current_approval_amount,
           row_number() OVER (PARTITION BY loan_number ORDER BY landed_at, filename) AS first_rn,
           row_number() OVER (PARTITION BY loan_number
                              ORDER BY landed_at DESC, filename DESC) AS last_rn,
           count(*) OVER (PARTITION BY loan_number) AS files
    FROM merged)
SELECT f.loan_number, f.files, f.filename AS first_file, l.filename AS last_file,
       f.current_approval_amount AS first_amount, l.current_approval_amount AS last_amount
FROM ordered f JOIN ordered l ON f.loan_number = l.loan_number AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.files >= 2
"""

FILE_ROW_COUNTS = """
SELECT filename, count(*) AS raw_rows, count(DISTINCT loan_number) AS merged_rows,
       count(*) - count(DISTINCT source_line) AS exact_copies, max(landed_at) AS landed_at
FROM relief_loans GROUP BY filename
"""

REPLACEMENT_CHAR_REPORT = f"""
WITH {MERGED_LOANS}
SELECT filename,
       count(*) FILTER (WHERE coalesce(contains(borrower_name, '�'), false)
                           OR coalesce(contains(project_county_name, '�'), false)
                           OR coalesce(contains(lender, '�'), false)) AS damaged_rows,
       count(*) AS rows
FROM merged GROUP BY filename HAVING damaged_rows > 0
"""

SCAN_ZIP_MEMBERS = """
SELECT archive, member, CAST(coalesce(strlen(body), 0) AS BIGINT) AS bytes
FROM wage_members
WHERE NOT suffix(member, '/')
  AND regexp_matches(regexp_extract(member, '[^/]*$'), '[0-9]{5}')
"""

_LOAN_COLS = ("loan_number, filename, source_line, landed_at, date_approved, borrower_name, "
              "borrower_state, project_state, project_county_name, naics_code, jobs_reported, "
              "lender, loan_status, initial_approval_amount, current_approval_amount, "
              "payroll_proceed, forgiveness_amount")

ALL_MERGED_LOANS = f"""
WITH {MERGED_LOANS}
SELECT {_LOAN_COLS} FROM merged
"""

LOAD_LOANS_INCREMENTAL = f"""
WITH {MERGED_LOANS}
SELECT {_LOAN_COLS} FROM merged
WHERE filename NOT IN (SELECT filename FROM loan_load_log WHERE status = 'complete')
"""

LOAD_STATE_CROSSWALK = "SELECT state, stusab, state_name, statens FROM state_codes"
LOAD_CENSUS_ESTIMATES = "SELECT * FROM county_population"
LOAD_ELECTION_RESULTS = """
SELECT year, state, state_po, county_name, county_fips, office, candidate, party,
       candidatevotes, totalvotes, mode
FROM county_votes
"""
LOAD_RURAL_URBAN_CODES = "SELECT DISTINCT * FROM rural_urban_codes"
LOAD_AREA_TITLES = "SELECT area_fips, area_title FROM area_titles"


COUNTY_INDUSTRY_MIX = """
WITH sums AS (
    SELECT lpad(area_fips, 5, '0') AS area_fips, industry_code,
           CASE WHEN count(*) FILTER (WHERE disclosure_code = 'N') = 0 THEN CAST(sum(total_annual_wages) AS BIGINT) END AS wages,
           CASE WHEN count(*) FILTER (WHERE disclosure_code = 'N') = 0 THEN CAST(sum(annual_avg_emplvl) AS BIGINT) END AS jobs
    FROM wage_annual
    WHERE own_code = 5 AND year = 2019 AND (length(industry_code) = 2 OR industry_code LIKE '__-__')
    GROUP BY ALL)
SELECT s.area_fips, s.industry_code, s.wages AS total_annual_wages, s.jobs AS annual_avg_emplvl,
       s.wages / nullif(a.wages, 0) AS wage_share, s.jobs / nullif(a.jobs, 0) AS job_share
FROM sums s LEFT JOIN sums a ON a.area_fips = s.area_fips AND a.industry_code = '10'
WHERE s.industry_code != '10'
"""

LOAN_APPROVALS_BY_MONTH = f"""
WITH {STATES},
latest AS (
    SELECT * FROM relief_loans
    QUALIFY row_number() OVER (PARTITION BY loan_number
                               ORDER BY landed_at DESC, filename DESC, source_line DESC) = 1),
months AS (
    SELECT state_name, count(*) AS loans, sum(current_approval_amount) AS current_approval_amount,
           median(current_approval_amount) AS median_amount,
           strftime(CASE WHEN regexp_full_match(date_approved, '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]')
                         THEN try_strptime(date_approved, '%m/%d/%Y') END, '%Y-%m') AS month
    FROM latest JOIN states ON project_state = stusab GROUP BY ALL)
SELECT *, CASE WHEN month IS NOT NULL THEN (
              SELECT sum(m.current_approval_amount) FROM months m
              WHERE m.state_name = months.state_name AND m.month <= months.month) END AS running_amount
FROM months
"""

FARM_LOANS_BY_LENDER = f"""
WITH {BRIDGE_CTE},
{URBANICITY_CTE},
urban AS (
    SELECT DISTINCT stusab, project_county_name, true AS in_town FROM bridge JOIN urbanicity USING (area_fips)
    JOIN state_codes USING (state_name) WHERE urbanicity = 'urban'),
latest AS (
    SELECT *, coalesce(naics_code LIKE '111%' OR naics_code LIKE '112%', false) AS farm FROM relief_loans
    QUALIFY row_number() OVER (PARTITION BY loan_number
                               ORDER BY landed_at DESC, filename DESC, source_line DESC) = 1)
SELECT lender, count(*) AS loans, count_if(farm) AS farm_loans, count_if(farm AND in_town) AS urban_farm_loans,
       count_if(farm) / count(*) AS farm_share,
       count_if(farm AND in_town) / nullif(count_if(farm), 0) AS urban_farm_share,
       sum(current_approval_amount) FILTER (WHERE farm) AS farm_amount,
       sum(current_approval_amount) FILTER (WHERE farm AND in_town) AS urban_farm_amount
FROM latest l LEFT JOIN urban u ON l.project_state = u.stusab AND l.project_county_name = u.project_county_name
WHERE lender IS NOT NULL GROUP BY lender
"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for the queries whose result SQL can state."""
    return {
        "county_industry_mix": COUNTY_INDUSTRY_MIX,
        "loan_approvals_by_month": LOAN_APPROVALS_BY_MONTH,
        "farm_loans_by_lender": FARM_LOANS_BY_LENDER,
        "loan_name_key": LOAN_NAME_KEY,
        "census_name_key": CENSUS_NAME_KEY,
        "fips_compose": FIPS_COMPOSE,
        "fips_pad": FIPS_PAD,
        "fips_repair": FIPS_REPAIR,
        "county_bridge": COUNTY_BRIDGE,
        "county_loans": COUNTY_LOANS,
        "county_census": COUNTY_CENSUS,
        "county_wages": COUNTY_WAGES,
        "county_elections": COUNTY_ELECTIONS,
        "county_elections_by_year": COUNTY_ELECTIONS_BY_YEAR,
        "county_urbanicity": COUNTY_URBANICITY,
        "county_features": COUNTY_FEATURES,
        "design_matrix": DESIGN_MATRIX,
        "preview_rows": PREVIEW_ROWS,
        "completeness_check": COMPLETENESS_CHECK,
        "treatment_encode": TREATMENT_ENCODE,
        "corr_matrix": CORR_MATRIX,
        "duplicate_feature_keys": DUPLICATE_FEATURE_KEYS,
        "wage_adjusted_loans_by_urbanicity": WAGE_ADJUSTED_LOANS_BY_URBANICITY,
        "top_counties_by_wage_adjusted_loans": TOP_COUNTIES_BY_WAGE_ADJUSTED_LOANS,
        "election_key_collisions": ELECTION_KEY_COLLISIONS,
        "incomplete_vote_counties": INCOMPLETE_VOTE_COUNTIES,
        "bridge_ambiguous_names": BRIDGE_AMBIGUOUS_NAMES,
        "county_match_rate_by_state": COUNTY_MATCH_RATE_BY_STATE,
        "unmatched_county_names": UNMATCHED_COUNTY_NAMES,
        "unknown_state_loans": UNKNOWN_STATE_LOANS,
        "loan_totals_by_state": LOAN_TOTALS_BY_STATE,
        "lender_concentration": LENDER_CONCENTRATION,
        "forgiveness_rate_by_county": FORGIVENESS_RATE_BY_COUNTY,
        "wage_growth_by_county": WAGE_GROWTH_BY_COUNTY,
        "suppressed_wage_areas": SUPPRESSED_WAGE_AREAS,
        "wage_area_titles": WAGE_AREA_TITLES,
        "loaded_files": LOADED_FILES,
        "latest_loan_state": LATEST_LOAN_STATE,
        "loan_revisions": LOAN_REVISIONS,
        "file_row_counts": FILE_ROW_COUNTS,
        "replacement_char_report": REPLACEMENT_CHAR_REPORT,
        "scan_zip_members": SCAN_ZIP_MEMBERS,
        "load_loans_incremental": LOAD_LOANS_INCREMENTAL,
        "resume_loan_load": ALL_MERGED_LOANS,
        "stream_loan_files": ALL_MERGED_LOANS,
        "stream_county_loan_totals": COUNTY_LOANS,
        "load_state_crosswalk": LOAD_STATE_CROSSWALK,
        "load_census_estimates": LOAD_CENSUS_ESTIMATES,
        "load_election_results": LOAD_ELECTION_RESULTS,
        "load_rural_urban_codes": LOAD_RURAL_URBAN_CODES,
        "load_area_titles": LOAD_AREA_TITLES,
    }
