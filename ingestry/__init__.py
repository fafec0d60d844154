"""ingestry: incremental ingestion and table maintenance on Spark.

The library turns report payloads, nested JSON records, CSV exports and file
listings into typed tables, merges each batch into its target by key, by date
range or both (per tenant), keeps snapshots and period rollups, and works out
what changed between a table and a file store.

Layout:

* ``sources``   -- readers that turn raw inputs into DataFrames
* ``functions`` -- Column expressions and name rules (text, dates, columns)
* ``operators`` -- DataFrame -> DataFrame transformations (merges, nesting,
  reconciliation, periods, ordered replay of many batches)
* ``sinks``     -- versioned table publishing and bulk text writes
* ``plans``     -- end-to-end jobs over named tables in a folder
* ``streaming`` -- Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
