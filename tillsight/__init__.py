"""tillsight: point-of-sale analytics on Spark.

The package turns till exports and a sales star schema into the figures a
retail analytics team needs: data-quality checks, revenue breakdowns by store,
product and time, significance tests, trends and short-range forecasts.

Every operator takes and returns Spark DataFrames (or Columns) and is written
with built-in Spark SQL expressions, so the work is planned by Catalyst and
runs on the executors.  Python runs on executors only in two small places:
the spreadsheet decoder and the per-series least-squares solve.

Layout:

* ``tillsight.sources``    reading tables and till exports, writing tables
* ``tillsight.functions``  column expressions (calendar fields, p-values, ...)
* ``tillsight.operators``  DataFrame-in, DataFrame-out building blocks
* ``tillsight.plans``      named jobs that read a table folder and return a result
* ``tillsight.streaming``  continuous ingest and aggregation of till exports
"""

__version__ = "0.1.0"
