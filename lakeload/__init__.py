"""lakeload: incremental snapshot ingestion on Apache Spark.

A landing zone receives dated ZIP archives of CSV exports from back-office systems. lakeload finds
the archives that landed after each feed's high-water mark, expands them on executors, routes every
CSV member to its target table, adds audit columns, conforms the text to declared types and
publishes partitioned Parquet tables. It also reads those tables back by typed bounds or key sets.

Every operator takes and returns DataFrames, so they compose with ``DataFrame.transform`` and leave
planning to Catalyst and adaptive execution.
"""

__version__ = "0.1.0"
