"""fixturelab: football results, bookmaker odds and outcome models as Spark DataFrame jobs.

The package is organised by the kind of work:

* ``functions`` - Column expressions (date parsing, exact rounding, great-circle distance).
* ``operators`` - DataFrame -> DataFrame transformations (odds, form windows, features, bets).
* ``sources``   - readers for stored tables, fetched index pages and landed CSV files, and sinks.
* ``models``    - MLlib training, time-ordered tuning and scoring.
* ``streaming`` - Structured Streaming jobs that keep current tables up to date.
* ``plans``     - runnable jobs of ``(spark, data_dir)`` that read the stored tables and chain
  the operators above.
"""

__all__ = ["functions", "operators", "sources", "models", "streaming", "plans"]
