"""Reference SQL (DuckDB dialect) for the object listing, used by the tests."""

from __future__ import annotations

_NAMED = """
WITH o AS (
  SELECT path, size_bytes, timezone('UTC', modified_at) AS modified_at,
         regexp_extract(path, '[^/]*$') AS file_name,
         CASE WHEN starts_with(path, 's3a://games-landing/raw/')
              THEN substr(path, length('s3a://games-landing/raw/') + 1) END AS rel
  FROM landing_files
), f AS (
  SELECT *, CASE WHEN strpos(rel, '/') > 0 THEN split_part(rel, '/', 1) END AS folder,
         CASE WHEN strpos(rel, '/') > 0 THEN substr(rel, strpos(rel, '/') + 1) END AS name
  FROM o
)
"""

FILE_STEMS_SQL = _NAMED + """
SELECT path AS PATH, file_name AS FILE_NAME, ends_with(file_name, '.csv') AS IS_CSV,
       CASE WHEN strpos(file_name, '.') = 0 THEN '' ELSE regexp_replace(file_name, '\\.[^.]*$', '') END AS STEM
FROM f
"""

LIST_SOURCE_FILES_SQL = _NAMED + """
SELECT path AS PATH, folder AS FOLDER, regexp_replace(name, '\\.csv$', '') AS STEM,
       size_bytes AS SIZE_BYTES, modified_at AS MODIFIED_AT
FROM f
WHERE folder IN ('athletes_summer_games', 'athletes_winter_games', 'regions')
  AND strpos(name, '/') = 0 AND ends_with(name, '.csv')
  AND NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND size_bytes > 0
"""

REDELIVERED_OBJECTS_SQL = _NAMED.replace(
    "SELECT path, size_bytes,", "SELECT path, size_bytes, body,") + """
, e AS (
  SELECT * FROM f
  WHERE folder IN ('athletes_summer_games', 'athletes_winter_games', 'regions')
    AND strpos(name, '/') = 0 AND ends_with(name, '.csv')
    AND NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND size_bytes > 0
), r AS (
  SELECT path, folder, modified_at,
         first_value(path) OVER (PARTITION BY folder, body ORDER BY modified_at, path) AS first_path
  FROM e
)
SELECT path AS PATH, folder AS FOLDER, first_path AS FIRST_PATH, modified_at AS MODIFIED_AT
FROM r WHERE path <> first_path
"""
