"""ledgerloom: catalog-driven CSV ingestion and ledger analytics on Spark.

The package is organised by role:

* ``sources``   -- reading the ledger tables, the column catalog and landing files.
* ``functions`` -- column expressions: type rules, NULL tokens, CSV text splitting, formatting.
* ``operators`` -- DataFrame-to-DataFrame steps: validation, ledger balances, analytics.
* ``plans``     -- end-to-end jobs that write tables: recreate, load, refresh, report.
* ``streaming`` -- Structured Streaming versions of ingestion and the ledger totals.

Every operator takes and returns DataFrames; nothing pulls table rows to the driver.
"""

__version__ = "0.1.0"
