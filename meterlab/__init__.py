"""meterlab: analytics for half-hourly household electricity readings on Apache Spark.

Layers:

- ``meterlab.functions``: column expressions (text parsing, calendar fields, time arithmetic).
- ``meterlab.sources``: declared-schema readers, shard-pruned scans, stored tables and views.
- ``meterlab.operators``: reusable DataFrame operators (quality, joins, dedup, ordered series).
- ``meterlab.plans``: the analyses as DataFrame-to-DataFrame transformations.
- ``meterlab.streaming``: Structured Streaming jobs over arriving readings.
- ``meterlab.jobs``: one function per analysis taking ``(spark, tables_root)``.
"""

__version__ = "0.1.0"
