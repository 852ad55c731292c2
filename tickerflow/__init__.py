"""tickerflow: news sentiment and market prices to per-symbol BUY / SELL / HOLD signals on Spark.

The package is organised by role:

* ``sources``   - readers for landed provider responses, quote downloads, stage tables and CSV exchange.
* ``functions`` - column expressions (Unicode trimming, lenient dates, label maps, signal thresholds).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (dedup, windows, joins, reports, models).
* ``plans``     - end-to-end jobs over a folder of input tables, one function per job.
* ``streaming`` - Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
