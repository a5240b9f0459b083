"""fillwise: execution and market-data analytics as Spark DataFrame jobs.

Layout:

* ``sources``   – reading the desk's tables, CSV backup/restore, bus payload parsing.
* ``functions`` – column-level building blocks shared by operators (latest row per key,
  tick cleaning, ordered scans split into chunks, trading-hour parsing, period keys).
* ``operators`` – DataFrame(s) -> DataFrame transformations: bars, signals, FIFO,
  statistics, risk, integrity checks, calendars, upserts, job statistics.
* ``plans``     – named jobs ``(spark, data_dir) -> DataFrame`` that read a folder of
  tables and run one operator chain with its default parameters.
* ``streaming`` – Structured Streaming versions of the live views.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
