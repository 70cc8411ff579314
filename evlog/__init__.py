"""evlog: Spark jobs over versioned event logs.

The package turns the raw tables of an event-sourced order/catalog platform
(change log, change feed, record archive, event store and the tracking tables
of downstream stores) into de-duplicated logs, replayed entity states, flat
analytic tables, trend and breakdown reports, search results and repair plans.

Layout:
  sources/    table schemas, batch and stream readers
  functions/  Column expressions (JSON access, time buckets, labels, text)
  operators/  DataFrame -> DataFrame building blocks
  plans/      one job per report or table, taking (spark, data_dir)
  streaming/  Structured Streaming jobs that keep tables up to date
"""

__version__ = "0.1.0"
