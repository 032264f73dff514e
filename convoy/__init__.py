"""convoy: fleet-operations analytics on Apache Spark.

The library turns the raw exports of a fleet-management service (accounts,
vehicles, driver and mechanic tasks, trips, repair reports, messages and the
log of write requests) into a star-schema warehouse, answers the service's
dashboard and day-to-day questions, and applies logged write requests in
bulk.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst sees one declarative plan per result.

Layout:

* ``convoy.sources``   -- table schemas, readers, writers and load helpers
* ``convoy.functions`` -- reusable column expressions and keyed helpers
* ``convoy.operators`` -- dimensions, facts, dashboard queries, lookups,
  availability, data-quality reports, request-log validation and changes
* ``convoy.plans``     -- multi-table jobs: warehouse builds, reloads,
  dashboard refresh, whole-log application, and the per-query jobs that
  read a folder of tables
* ``convoy.streaming`` -- Structured Streaming versions of the request-log jobs
"""

__version__ = "0.1.0"
