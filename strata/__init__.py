"""strata: layered (bronze / silver / gold) data pipelines as Spark DataFrame operators.

The package is organised by role:

* ``strata.sources``   - readers for landing drops (CSV, delimited text, Parquet,
  workbooks, JDBC snapshots, JSON API responses) and for stored tables.
* ``strata.sinks``     - partition-replacing, appending and overwriting writers,
  schema-checked writes, row-count-sized writes and CSV export.
* ``strata.functions`` - column expressions (file-name dates, null tokens, lap-time
  text, URL checks, JSON flattening).
* ``strata.operators`` - reusable DataFrame operators: lineage columns, quality
  rules, current-row selection, checked upserts of ordered drops, profiles, top-k.
* ``strata.plans``     - the motor-racing pipeline composed from those operators:
  table contracts, bronze loads, silver promotions, gold star schema and reports.
* ``strata.streaming`` - Structured Streaming ingestion of landing folders.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
