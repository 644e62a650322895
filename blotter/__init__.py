"""Spark-native warehouse for reported crime events.

The package turns raw event records into a tested star schema: it loads CSV
exports into a typed landing table, merges a change feed of report versions,
cleans the rows, derives deterministic hash keys, builds conformed dimensions,
a transaction fact, periodic and cumulative snapshots and composition
profiles, and proves with data-quality checks that every rollup reconciles.

Sub-packages:

* ``functions``  -- column expressions (cleaning, keys, CSV text handling).
* ``operators``  -- reusable DataFrame operators (dimensions, facts, checks,
  analyses, version handling), parameterised by column names.
* ``sources``    -- landing schema, CSV export ingest, loads and table storage.
* ``plans``      -- the crime warehouse composed from the operators, and the
  named jobs that read a folder of input tables.
* ``streaming``  -- Structured Streaming jobs that keep the landing table and
  the snapshots current as files and feed versions arrive.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
