"""starmart: a PySpark engine that turns raw order-to-cash extracts into a tested star schema.

The library is organised in layers that compose through ``DataFrame.transform``:

* ``starmart.functions`` - column expressions (text cleansing, safe date parsing, hashed keys, calendar)
* ``starmart.operators`` - reusable ``DataFrame -> DataFrame`` operators (dedupe, lookups, type-2 history,
  upsert with schema sync, data-quality checks)
* ``starmart.sources`` - declared source schemas, conformed reads and stored-state handling
* ``starmart.plans`` - the warehouse relations (staging, intermediate, dimensions, facts, reports)
* ``starmart.streaming`` - Structured Streaming forms of the incremental loads
* ``starmart.jobs`` - runnable jobs taking ``(spark, source_dir)`` and returning a DataFrame
"""

__version__ = "0.1.0"
