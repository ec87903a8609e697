"""cardiolake: bedside heart-rate telemetry analytics on Apache Spark.

The package turns device exports, reading and heartbeat topics, stored points and
load-test logs into the tables a ward dashboard, an on-call engineer and a capacity
planner need. Every job is a DataFrame plan (batch or Structured Streaming) so that
Catalyst prunes columns, pushes filters into the Parquet scans and runs aggregates
partially before the shuffle.

Layout:

- ``sources``   readers for topics, export files, log files and replicas
- ``functions`` column-level helpers (ISO time parsing, text rendering)
- ``operators`` DataFrame -> DataFrame building blocks shared by batch and streaming
- ``sinks``     CSV, text, line-protocol, metrics, JDBC and replicated writers
- ``plans``     the named jobs, each a function ``(spark, data_dir) -> DataFrame``
- ``streaming`` Structured Streaming jobs (ingest, live alerts, failover watch)
"""

__version__ = "0.1.0"
