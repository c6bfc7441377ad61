"""Reference SQL (DuckDB dialect) for the curated model, used by the tests.

The statements read the raw tables registered as views under their own names
(``region_codes``, ``summer_entries``, ``winter_entries``) and state what the
model computes in plain relational terms: DISTINCT for exact de-duplication,
``IS NOT DISTINCT FROM`` for the null-safe identity join, and ``row_number``
over identical result rows for the ordinal.
"""

from __future__ import annotations


def enc(expr: str) -> str:
    """SQL for the null-aware, length-prefixed encoding of one field."""
    text = f"CAST({expr} AS VARCHAR)"
    return f"COALESCE(CAST(strlen({text}) AS VARCHAR) || ':' || {text}, '~')"


def md5_of(*exprs: str) -> str:
    return "md5(" + " || ".join(enc(e) for e in exprs) + ")"


CURATED_CTES = f"""
regions AS (
  SELECT DISTINCT NOC, region AS REGION, notes AS NOTES FROM region_codes
),
s AS (
  SELECT DISTINCT Name, Sex, Age, Height, Weight, Team, NOC, Year, Season, City, Sport, Event, Medal
  FROM summer_entries
),
w AS (
  SELECT DISTINCT NOC, Name, Sex, Team, Year, Season, City, Sport, Event, Medal, Bib
  FROM winter_entries
),
u AS (
  SELECT Name, Sex, Age, Height, Weight, Team, NOC, Year, Season, City, Sport, Event, Medal,
         CAST(NULL AS BIGINT) AS Bib FROM s
  UNION ALL
  SELECT Name, Sex, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), Team, NOC,
         Year, Season, City, Sport, Event, Medal, Bib FROM w
),
athletes AS (
  SELECT {md5_of('Name', 'Sex', 'NOC', 'Team')} AS ATHLETEID, Name AS NAME, Sex AS SEX,
         CAST(NULL AS INTEGER) AS AGE, NOC, Team AS TEAM
  FROM (SELECT DISTINCT Name, Sex, NOC, Team FROM u)
),
pairs AS (
  SELECT u.Year AS YEAR, u.Season AS SEASON, u.City AS CITY, u.Sport AS SPORT,
         u.Event AS EVENT, u.Medal AS MEDAL, a.ATHLETEID
  FROM u JOIN athletes a
    ON u.Name IS NOT DISTINCT FROM a.NAME AND u.Sex IS NOT DISTINCT FROM a.SEX
   AND u.NOC IS NOT DISTINCT FROM a.NOC
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, SEASON, CITY, SPORT, EVENT, MEDAL, ATHLETEID) AS rn
  FROM pairs
),
event_results AS (
  SELECT {md5_of('YEAR', 'SEASON', 'CITY', 'SPORT', 'EVENT', 'MEDAL', 'ATHLETEID', 'rn')} AS EVENTRESULTID,
         YEAR, SEASON, CITY, SPORT, EVENT, MEDAL, ATHLETEID
  FROM numbered
)
"""


def with_curated(select: str) -> str:
    """Prefix a statement over regions / athletes / event_results with the model."""
    return "WITH " + CURATED_CTES.strip() + "\n" + select


BUILD_REGIONS_SQL = with_curated("SELECT NOC, REGION, NOTES FROM regions")
BUILD_ATHLETES_SQL = with_curated("SELECT ATHLETEID, NAME, SEX, AGE, NOC, TEAM FROM athletes")
BUILD_EVENT_RESULTS_SQL = with_curated(
    "SELECT EVENTRESULTID, YEAR, SEASON, CITY, SPORT, EVENT, MEDAL, ATHLETEID FROM event_results")
BUILD_EVENT_RESULTS_FOUR_KEY_SQL = with_curated(f"""
, pairs4 AS (
  SELECT Year AS YEAR, Season AS SEASON, City AS CITY, Sport AS SPORT, Event AS EVENT, Medal AS MEDAL,
         {md5_of('Name', 'Sex', 'NOC', 'Team')} AS ATHLETEID FROM u
), numbered4 AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, SEASON, CITY, SPORT, EVENT, MEDAL, ATHLETEID) AS rn
  FROM pairs4
)
SELECT {md5_of('YEAR', 'SEASON', 'CITY', 'SPORT', 'EVENT', 'MEDAL', 'ATHLETEID', 'rn')} AS EVENTRESULTID,
       YEAR, SEASON, CITY, SPORT, EVENT, MEDAL, ATHLETEID FROM numbered4
""")
DEDUP_ROWS_SQL = """
SELECT DISTINCT Name, Sex, Age, Height, Weight, Team, NOC, Year, Season, City, Sport, Event, Medal
FROM summer_entries
"""
UNION_SEASONS_SQL = with_curated(
    "SELECT Name, Sex, Age, Height, Weight, Team, NOC, Year, Season, City, Sport, Event, Medal, Bib FROM u")
ROW_MD5_SQL = f"SELECT idx, {md5_of('Name', 'Sex', 'NOC', 'Team', 'Event')} AS ROW_MD5 FROM summer_entries"
