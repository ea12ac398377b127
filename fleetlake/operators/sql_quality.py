"""DuckDB statements of the data quality reports, for checking the Spark jobs."""

# Size of every raw folder.
RAW_PARTITION_SIZES_SQL = """SELECT dt, hour, count(*)::BIGINT AS file_count, sum(row_count)::BIGINT AS row_count,
       sum(size_bytes)::BIGINT AS size_bytes
FROM raw_files GROUP BY dt, hour"""
