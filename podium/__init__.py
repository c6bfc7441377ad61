"""podium: multi-sport competition results on Spark.

Loads region codes and per-season entry lists (from tables or from CSV objects
landing in an object-store prefix), normalises them into the curated
``regions`` / ``athletes`` / ``event_results`` tables with deterministic keys,
validates keys and references, upserts into catalog or JDBC tables in batch or
incrementally, and runs the standard and extended reports.

Sub-packages:

* ``functions`` - column expressions (content-hash keys, decades, name folding)
* ``sources``   - raw tables, landed-object listing and CSV parsing
* ``operators`` - generic DataFrame operators (dedup, union, checks, upserts,
  sketches, connected components, sampling)
* ``plans``     - the sports model, reports and load jobs
* ``streaming`` - Structured Streaming jobs over arriving rows and objects
* ``jobs``      - one ``(spark, data_dir)`` entry point per named query
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
