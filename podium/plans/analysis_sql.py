"""Reference SQL (DuckDB dialect) for the exact extended reports, used by the tests."""

from __future__ import annotations

from podium.plans.model_sql import with_curated

_MEDAL_ROWS = """
, medal_rows AS (
  SELECT e.YEAR, e.SEASON, e.MEDAL, r.REGION
  FROM event_results e
  LEFT JOIN athletes a ON e.ATHLETEID = a.ATHLETEID
  LEFT JOIN regions r ON r.NOC = a.NOC
  WHERE e.MEDAL IS NOT NULL
)
"""

_MEDAL_COUNTS = """COUNT(*) FILTER (WHERE MEDAL = 'Gold') AS GOLD,
       COUNT(*) FILTER (WHERE MEDAL = 'Silver') AS SILVER,
       COUNT(*) FILTER (WHERE MEDAL = 'Bronze') AS BRONZE,
       COUNT(*) AS TOTAL"""

MEDAL_TABLE_BY_REGION_SQL = with_curated(_MEDAL_ROWS + f"""
SELECT REGION, {_MEDAL_COUNTS} FROM medal_rows GROUP BY REGION
ORDER BY GOLD DESC, SILVER DESC, BRONZE DESC, REGION ASC NULLS LAST
""")

MEDAL_TABLE_BY_EDITION_SQL = with_curated(_MEDAL_ROWS + f"""
SELECT YEAR, SEASON, REGION, {_MEDAL_COUNTS} FROM medal_rows GROUP BY YEAR, SEASON, REGION
""")

REGION_FIRST_MEDAL_SQL = with_curated(_MEDAL_ROWS + """
SELECT REGION, MIN(YEAR) AS FIRST_MEDAL_YEAR,
       MIN(YEAR) FILTER (WHERE MEDAL = 'Gold') AS FIRST_GOLD_YEAR,
       MIN(SEASON) FILTER (WHERE YEAR = first_year) AS FIRST_SEASON
FROM (SELECT *, MIN(YEAR) OVER (PARTITION BY REGION) AS first_year FROM medal_rows)
GROUP BY REGION
""")

PARTICIPATION_BY_REGION_AND_SEX_SQL = with_curated("""
, per_athlete AS (SELECT ATHLETEID, COUNT(*) AS n FROM event_results GROUP BY ATHLETEID)
SELECT r.REGION, a.SEX, COUNT(*) AS ATHLETES, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS RESULTS
FROM athletes a LEFT JOIN regions r ON r.NOC = a.NOC
LEFT JOIN per_athlete p ON p.ATHLETEID = a.ATHLETEID
GROUP BY r.REGION, a.SEX
""")

EDITION_SUMMARY_SQL = with_curated("""
, reached AS (
  SELECT e.YEAR, e.SEASON, COUNT(DISTINCT r.REGION) AS REGIONS
  FROM event_results e JOIN athletes a ON e.ATHLETEID = a.ATHLETEID
  LEFT JOIN regions r ON r.NOC = a.NOC
  GROUP BY e.YEAR, e.SEASON
), base AS (
  SELECT YEAR, SEASON, list_sort(list_distinct(list(CITY))) AS CITIES, COUNT(*) AS RESULTS,
         COUNT(DISTINCT ATHLETEID) AS ATHLETES, COUNT(DISTINCT SPORT) AS SPORTS,
         COUNT(DISTINCT EVENT) AS EVENTS, COUNT(MEDAL) AS MEDALS
  FROM event_results GROUP BY YEAR, SEASON
)
SELECT b.YEAR, b.SEASON, b.CITIES, b.RESULTS, b.ATHLETES, COALESCE(x.REGIONS, 0) AS REGIONS,
       b.SPORTS, b.EVENTS, b.MEDALS
FROM base b LEFT JOIN reached x
  ON b.YEAR IS NOT DISTINCT FROM x.YEAR AND b.SEASON IS NOT DISTINCT FROM x.SEASON
""")

EVENTS_PER_SPORT_BY_DECADE_SQL = with_curated("""
SELECT SPORT, SEASON, CAST((YEAR // 10) * 10 AS INTEGER) AS DECADE,
       COUNT(DISTINCT EVENT) AS EVENTS, COUNT(*) AS RESULTS
FROM event_results GROUP BY ALL
""")

TOP_MEDAL_ATHLETES_SQL = with_curated("""
, counts AS (
  SELECT ATHLETEID, COUNT(*) AS MEDALS, COUNT(*) FILTER (WHERE MEDAL = 'Gold') AS GOLD
  FROM event_results WHERE MEDAL IS NOT NULL GROUP BY ATHLETEID
)
SELECT c.ATHLETEID, a.NAME, a.TEAM, a.NOC, c.MEDALS, c.GOLD
FROM counts c LEFT JOIN athletes a ON a.ATHLETEID = c.ATHLETEID
ORDER BY c.MEDALS DESC, c.GOLD DESC, c.ATHLETEID ASC LIMIT 10
""")

MULTI_TEAM_IDENTITIES_SQL = with_curated("""
, groups AS (
  SELECT NAME, SEX, NOC, list_sort(list(TEAM) FILTER (WHERE TEAM IS NOT NULL))
           || CASE WHEN COUNT(*) FILTER (WHERE TEAM IS NULL) > 0 THEN [NULL::VARCHAR] ELSE [] END AS TEAMS,
         COUNT(*) AS TEAM_COUNT
  FROM athletes GROUP BY NAME, SEX, NOC HAVING COUNT(*) > 1
), entries AS (SELECT Name, Sex, NOC, COUNT(*) AS n FROM u GROUP BY Name, Sex, NOC)
SELECT g.NAME, g.SEX, g.NOC, g.TEAMS, g.TEAM_COUNT, (g.TEAM_COUNT - 1) * COALESCE(e.n, 0) AS EXTRA_RESULTS
FROM groups g LEFT JOIN entries e
  ON g.NAME IS NOT DISTINCT FROM e.Name AND g.SEX IS NOT DISTINCT FROM e.Sex AND g.NOC IS NOT DISTINCT FROM e.NOC
""")

ATHLETE_CAREER_SPAN_SQL = with_curated("""
SELECT ATHLETEID, MIN(YEAR) AS FIRST_YEAR, MAX(YEAR) AS LAST_YEAR,
       COUNT(DISTINCT (YEAR, SEASON)) AS EDITIONS, COUNT(*) AS RESULTS, COUNT(MEDAL) AS MEDALS
FROM event_results GROUP BY ATHLETEID
""")

FEMALE_SHARE_BY_DECADE_SQL = with_curated("""
SELECT e.SEASON, CAST((e.YEAR // 10) * 10 AS INTEGER) AS DECADE, COUNT(*) AS RESULTS,
       COUNT(*) FILTER (WHERE a.SEX = 'F') AS FEMALE,
       COUNT(*) FILTER (WHERE a.SEX = 'F') / COUNT(*) AS FEMALE_SHARE
FROM event_results e LEFT JOIN athletes a ON a.ATHLETEID = e.ATHLETEID
GROUP BY ALL
""")

AGE_QUARTILES_BY_SPORT_SQL = with_curated("""
SELECT Sport, Sex, COUNT(*) AS ENTRIES, quantile_cont(Age, 0.25) AS AGE_P25,
       quantile_cont(Age, 0.5) AS AGE_MEDIAN, quantile_cont(Age, 0.75) AS AGE_P75
FROM u WHERE Age IS NOT NULL GROUP BY Sport, Sex
""")

REGION_CODE_ALIASES_SQL = with_curated("""
SELECT REGION, list_sort(list(DISTINCT NOC) FILTER (WHERE NOC IS NOT NULL)) AS NOCS,
       COUNT(DISTINCT NOC) AS CODE_COUNT
FROM regions WHERE REGION IS NOT NULL GROUP BY REGION HAVING COUNT(DISTINCT NOC) > 1
""")

DUPLICATE_ENTRY_REPORT_SQL = """
WITH s AS (SELECT COUNT(*) AS n FROM summer_entries
           GROUP BY Name, Sex, Age, Height, Weight, Team, NOC, Year, Season, City, Sport, Event, Medal),
     w AS (SELECT COUNT(*) AS n FROM winter_entries
           GROUP BY NOC, Name, Sex, Team, Year, Season, City, Sport, Event, Medal, Bib)
SELECT 'summer_entries' AS TABLE_NAME, SUM(n) AS ROWS, COUNT(*) AS DISTINCT_ROWS,
       SUM(n) - COUNT(*) AS REPEATED_ROWS, COUNT(*) FILTER (WHERE n > 1) AS REPEATED_GROUPS FROM s
UNION ALL
SELECT 'winter_entries', SUM(n), COUNT(*), SUM(n) - COUNT(*), COUNT(*) FILTER (WHERE n > 1) FROM w
"""

MEDAL_EVENTS_BY_TEAM_SQL = with_curated("""
, won AS (
  SELECT DISTINCT a.TEAM, e.YEAR, e.SEASON, e.EVENT, e.MEDAL
  FROM event_results e LEFT JOIN athletes a ON a.ATHLETEID = e.ATHLETEID
  WHERE e.MEDAL IS NOT NULL
)
SELECT TEAM, COUNT(*) FILTER (WHERE MEDAL = 'Gold') AS GOLD, COUNT(*) FILTER (WHERE MEDAL = 'Silver') AS SILVER,
       COUNT(*) FILTER (WHERE MEDAL = 'Bronze') AS BRONZE, COUNT(*) AS TOTAL
FROM won GROUP BY TEAM
""")

BODY_METRICS_BY_SPORT_SQL = with_curated("""
SELECT Sport, Sex, COUNT(*) AS ENTRIES, COUNT(Height) AS MEASURED, AVG(Height) AS AVG_HEIGHT,
       AVG(Weight) AS AVG_WEIGHT
FROM s GROUP BY Sport, Sex
""")

REPEAT_HOST_CITIES_SQL = with_curated("""
, editions AS (
  SELECT DISTINCT CITY, YEAR, SEASON FROM event_results
  WHERE CITY IS NOT NULL AND YEAR IS NOT NULL AND SEASON IS NOT NULL
)
SELECT CITY, COUNT(*) AS games_count,
       list(CAST(YEAR AS VARCHAR) || ' ' || SEASON ORDER BY YEAR, SEASON) AS EDITIONS
FROM editions GROUP BY CITY HAVING COUNT(*) >= 2
ORDER BY games_count DESC, CITY ASC
""")

CHECK_PRIMARY_KEY_SQL = with_curated("""
SELECT 'regions' AS TABLE_NAME, NOC AS KEY_VALUE, COUNT(*) AS ROW_COUNT FROM regions
GROUP BY NOC HAVING NOC IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'athletes', ATHLETEID, COUNT(*) FROM athletes GROUP BY ATHLETEID HAVING ATHLETEID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'event_results', EVENTRESULTID, COUNT(*) FROM event_results
GROUP BY EVENTRESULTID HAVING EVENTRESULTID IS NULL OR COUNT(*) > 1
""")

CHECK_FOREIGN_KEY_SQL = with_curated("""
SELECT 'athletes' AS TABLE_NAME, 'NOC' AS COLUMN_NAME, NOC AS KEY_VALUE, COUNT(*) AS ROW_COUNT
FROM athletes WHERE NOC IS NOT NULL AND NOC NOT IN (SELECT NOC FROM regions WHERE NOC IS NOT NULL)
GROUP BY NOC
UNION ALL
SELECT 'event_results', 'ATHLETEID', ATHLETEID, COUNT(*)
FROM event_results WHERE ATHLETEID IS NOT NULL
  AND ATHLETEID NOT IN (SELECT ATHLETEID FROM athletes WHERE ATHLETEID IS NOT NULL)
GROUP BY ATHLETEID
""")

CONFLICTING_ENTRIES_SQL = with_curated("""
, listed AS (
  SELECT Name, Sex, NOC, Team, Year, Season, Sport, Event, COUNT(*) AS LISTED, COUNT(Medal) AS MEDAL_ROWS,
         list_filter([
           CASE WHEN COUNT(DISTINCT City) + MAX(CAST(City IS NULL AS INT)) > 1 THEN 'City' END,
           CASE WHEN COUNT(DISTINCT Age) + MAX(CAST(Age IS NULL AS INT)) > 1 THEN 'Age' END,
           CASE WHEN COUNT(DISTINCT Height) + MAX(CAST(Height IS NULL AS INT)) > 1 THEN 'Height' END,
           CASE WHEN COUNT(DISTINCT Weight) + MAX(CAST(Weight IS NULL AS INT)) > 1 THEN 'Weight' END,
           CASE WHEN COUNT(DISTINCT Medal) + MAX(CAST(Medal IS NULL AS INT)) > 1 THEN 'Medal' END,
           CASE WHEN COUNT(DISTINCT Bib) + MAX(CAST(Bib IS NULL AS INT)) > 1 THEN 'Bib' END
         ], lambda c: c IS NOT NULL) AS CONFLICTS
  FROM u WHERE Name IS NOT NULL GROUP BY Name, Sex, NOC, Team, Year, Season, Sport, Event
)
SELECT * FROM listed WHERE len(CONFLICTS) > 0
""")

LONGEST_GOLD_STREAKS_SQL = with_curated("""
, editions AS (
  SELECT SEASON, EVENT, YEAR, LAG(YEAR) OVER (PARTITION BY SEASON, EVENT ORDER BY YEAR) AS previous
  FROM (SELECT DISTINCT SEASON, EVENT, YEAR FROM event_results WHERE YEAR IS NOT NULL AND EVENT IS NOT NULL)
), gold AS (
  SELECT DISTINCT e.SEASON, e.EVENT, e.YEAR, r.REGION
  FROM event_results e JOIN athletes a ON a.ATHLETEID = e.ATHLETEID JOIN regions r ON r.NOC = a.NOC
  WHERE e.MEDAL = 'Gold' AND r.REGION IS NOT NULL
), begun AS (
  SELECT g.*, p.YEAR IS NULL AS starts
  FROM gold g JOIN editions d ON d.SEASON IS NOT DISTINCT FROM g.SEASON AND d.EVENT = g.EVENT AND d.YEAR = g.YEAR
  LEFT JOIN gold p ON p.SEASON IS NOT DISTINCT FROM g.SEASON AND p.EVENT = g.EVENT AND p.REGION = g.REGION AND p.YEAR = d.previous
), counted AS (
  SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY SEASON, EVENT, REGION ORDER BY YEAR) AS streak FROM begun
)
SELECT SEASON, EVENT, REGION, MIN(YEAR) AS FIRST_YEAR, MAX(YEAR) AS LAST_YEAR, COUNT(*) AS EDITIONS
FROM counted GROUP BY SEASON, EVENT, REGION, streak
QUALIFY COUNT(*) = MAX(COUNT(*)) OVER (PARTITION BY SEASON, EVENT)
""")

MEDALS_AGAINST_EXPECTATION_SQL = with_curated("""
, teams AS (
  SELECT MIN(NOC) AS NOC, MIN(Year) AS Year, MIN(Season) AS Season, MIN(Event) AS Event, COUNT(Medal) > 0 AS won
  FROM team_entries GROUP BY team_id
), rated AS (
  SELECT *, AVG(CAST(won AS INT)) OVER (PARTITION BY Year, Season, Event) AS rate FROM teams
)
SELECT r.REGION, COUNT(*) AS TEAMS, COUNT(*) FILTER (WHERE won) AS MEDALS, SUM(rate) AS EXPECTED,
       CASE WHEN SUM(rate) > 0 THEN COUNT(*) FILTER (WHERE won) / SUM(rate) END AS RATIO
FROM rated t LEFT JOIN regions r ON r.NOC = t.NOC GROUP BY r.REGION
""")
