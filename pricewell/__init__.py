"""Online-shop feature, price-decision and listing jobs on Spark.

Modules:

* ``sources``   table schemas, readers and sinks (upserts, partitioned writes)
* ``functions`` column expressions (scoring formulas, text cleaning) and the
  small per-page HTML helper used by the listing parser
* ``operators`` reusable DataFrame operators: hot-key-aware ordered scans,
  as-of joins, latest-row-per-key, the anchored per-user rate limiter
* ``plans``     the batch jobs (ingestion, user and SKU features, feeds,
  price decisions, price-log reports, listings, models)
* ``streaming`` the same jobs over Structured Streaming
"""

__all__ = ["session"]
