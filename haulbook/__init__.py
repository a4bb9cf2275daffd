"""haulbook: batch and streaming analytics for a moving-services marketplace on Spark.

Customers plan household moves, movers publish versioned rate cards, customers
compare quotes and book jobs.  Every job in this package is a function from
DataFrames to DataFrames, so Catalyst plans each one as a whole and the work
is spread over the cluster by Spark's own joins, aggregations and windows.

Subpackages:

* ``sources``   declared table schemas, readers, ingest jobs, CSV exports,
                merges and backfills that write tables back.
* ``functions`` column expressions shared by the jobs (distances, job states,
                move slots, rounding).
* ``operators`` reusable relational building blocks: route stops, current
                rate cards, radius joins, calendars, volume bands, ledgers.
* ``plans``     the jobs themselves: reports, calendars, audits, matching,
                pricing and route validation.
* ``streaming`` Structured Streaming versions of the log and lead jobs.
"""

__version__ = "0.1.0"
