"""Named jobs.  Each takes (spark, folder of Parquet tables) and returns a
DataFrame: ``analysis`` (sales breakdowns and tests), ``forecasting``
(trends, models and forecasts), ``ingest`` (loading and data quality),
``reports`` (summaries written as tables) and ``streams`` (streaming jobs).
``warehouse`` merges till batches into a versioned fact table, ``base``
builds the shared sales rows, and ``sql`` holds reference SQL for checking
the jobs with DuckDB.
"""
