"""tickflow: batch and streaming analytics over raw market-quote feeds on Spark.

The library turns raw quote lines and symbol-list lines into typed quotes,
names them from the symbol list (currently, or as of arrival), and maintains
two results: a monthly summary per company and price-swing anomalies over
hopping day windows. Results can be published as keyed JSON documents and
kept in upserted keyed tables that answer "newest first" queries.

Layout:
  functions/  column expressions (dates, ratios, keys, line patterns)
  sources/    feed tables, CSV directories, topic records
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs that read a data folder and return a result
  streaming/  Structured Streaming forms of the live jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
