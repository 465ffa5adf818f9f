"""linecast: over/under market analytics on Spark.

The package turns raw college-football feeds (games, bookmaker quotes, per-game
team efficiency, season ratings) into typed tables, builds point-in-time team
form and prior-season rating features, fits and calibrates boosted-tree models
with time-ordered validation, and reports model metrics and expected-value
backtests. Every step is a lazy Spark DataFrame plan.

Layout:

* ``functions``  column-level helpers (number parsing, key normalisation).
* ``sources``    table readers, raw JSON payload scans, CSV and table sinks.
* ``operators``  reusable DataFrame operators (first arrival, closing line,
                 rolling form, distributed ordering, metrics, backtests).
* ``plans``      end-to-end datasets, features, models and reports.
* ``streaming``  Structured Streaming versions of the ingest and totals jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
