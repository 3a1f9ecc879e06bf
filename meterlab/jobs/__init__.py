"""Ready-to-run jobs: each takes a ``SparkSession`` and the folder holding the raw tables
(``meter_readings``, ``households``, ``weather_hourly``, ``weather_daily``, ``acorn_details``,
one Parquet dataset each) and returns the result as a lazy ``DataFrame``.

Jobs that store tables write them under ``spark.checkpoint.dir`` (see
``meterlab.sources.storage``) and return the stored table.
"""
