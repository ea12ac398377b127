"""fleetlake: device-telemetry lake jobs on Spark.

Ingest validated device events from a message stream into a partitioned raw
zone, rebuild a deduplicated staging table and a star schema with a type 2
device history, and compute fleet metrics and pipeline health reports, as
DataFrame jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
