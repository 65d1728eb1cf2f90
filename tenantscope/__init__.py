"""tenantscope: governance analytics for an analytics tenant on Apache Spark.

The library audits activity logs for external data access, flattens nested
workspace scan results into a deduplicated connection inventory, keeps that
inventory current through full, incremental, replayed and streaming merges, and
answers reporting queries by actor, operation, connector and owner.

Every job is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs, so the work is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
