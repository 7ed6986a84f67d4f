"""Spark-native analytics for real-estate listing feeds.

Every report is a lazy function from DataFrames to a DataFrame; every batch job
reads a folder of Parquet tables and returns such a DataFrame.  Modules:

- ``sources``: table readers and writers (Parquet tables, run-log exports,
  registry text, JDBC listing relations).
- ``functions``: column expressions shared by the reports (bands, predicates,
  text stripping, UTC time helpers).
- ``operators``: reusable relational building blocks (top-k per group, latest
  version per key, exact quantiles, connected components, versioned storage,
  consecutive numbering).
- ``plans``: the reports and maintenance jobs themselves.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
