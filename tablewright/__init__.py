"""tablewright: build and maintain analytical tables on Spark.

The package turns queries into stored tables and views, applies incremental
appends and keyed upserts, keeps type-2 history of changing rows, enforces
column contracts and constraints before a table is published, runs data tests,
compares tables and profiles a catalog. Every operation is a DataFrame plan, so
Catalyst and adaptive execution choose the physical strategy.

Layout:

* ``functions``  -- scalar Column helpers (hashing, parsing, interval and text).
* ``sources``    -- reading named sources, CSV seeds and JDBC tables.
* ``operators``  -- pure DataFrame transforms: upserts, schema evolution,
  snapshots, contracts and constraints, data tests, diffs, catalog profiles.
* ``plans``      -- stored tables: staged writes, atomic swaps, views,
  incremental and snapshot runs that survive restarts.
* ``streaming``  -- the same loads fed by Structured Streaming.
* ``jobs``       -- the parcel-carrier warehouse project built with the above.
"""

__version__ = "0.1.0"
