"""wayfare: travel-agency analytics and bulk table maintenance on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``wayfare.plans`` holds the agency's reports and jobs (fares, package
  pricing, customer spend, reservation counts, text lists, place requests,
  dump loading, validated loads);
* ``wayfare.operators`` holds the reusable relational building blocks they
  are made of (single-valued lookups, integrity checks, bulk updates,
  cascades, surrogate keys);
* ``wayfare.functions`` holds column expressions (name normalising,
  collation, decimal rounding, ordered text lists);
* ``wayfare.sources`` reads typed tables and SQL dump text, and writes
  tables to fresh locations;
* ``wayfare.streaming`` runs the incremental versions of the loads and
  reports with Structured Streaming;
* ``wayfare.sql`` registers the reports as SQL functions.
"""

__version__ = "0.1.0"
