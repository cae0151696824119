"""fieldbook: batch and streaming analytics over raw operational tables, written for Spark.

The package is organised by layer:

* ``sources``   - declared schemas, typed readers for Parquet and CSV, and table sinks.
* ``functions`` - column expressions: lenient parsing, elapsed time, guarded ratios, bands.
* ``operators`` - reusable DataFrame operators: cleaning, joins, summaries, ranking, top-k.
* ``plans``     - one module per business area, composing operators into ready-made jobs.
* ``streaming`` - Structured Streaming versions of the ingest and summary jobs.
* ``run``       - a command-line runner for one job (``python -m fieldbook.run``).

Every job takes a SparkSession and the folder holding the raw tables and returns a lazy
DataFrame; jobs that publish a table write it first and return the written table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
