"""terrace: layered batch analytics for a marketplace dataset on stock Apache Spark.

Raw CSV drops are landed and loaded into stamped bronze Parquet, cleaned into silver
tables (whole-row deduplication, null counts, type-based defaults) and joined into a
sales model; on top of the layers sit reporting, history, streaming, approximate and
machine-learning jobs. Every step is a DataFrame function, so Catalyst plans it and the
cluster runs it.

Subpackages:

- ``functions``  column expressions shared by the jobs (normalisation, UTC calendar
  helpers, null defaults, words).
- ``sources``    raw, Parquet and catalog readers, file listing and archive landing.
- ``sinks``      Parquet, path-table and catalog writers with save-mode rules.
- ``operators``  DataFrame-to-DataFrame building blocks (cleaning, profiling, current
  state, history, analytics, graph, approximate, models).
- ``plans``      runnable jobs and reports: each takes a session and a folder of source
  tables and returns a DataFrame.
- ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
