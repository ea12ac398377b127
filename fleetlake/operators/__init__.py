"""DataFrame-to-DataFrame operators: ingest, staging, star schema, metrics, health."""
