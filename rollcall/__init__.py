"""rollcall: location-verified staff attendance analytics on Apache Spark.

The package turns raw geofenced QR scans, sign-up and login request logs and
admin change feeds into verified daily attendance logs, strikes, dashboards
and payroll reports.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the same code runs on a laptop or a large cluster.

Layout
------
``functions``  column expressions (great-circle distance, JavaScript-style
               whitespace, phone format, time arithmetic).
``sources``    declared table schemas, strict readers and request-body parsers.
``operators``  DataFrame -> DataFrame transforms, one per business rule.
``plans``      jobs of ``(spark, data_dir)`` that read the tables, run the
               operators and write their result tables.
``streaming``  Structured Streaming versions of the continuous jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
