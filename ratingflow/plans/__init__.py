"""End-to-end jobs and reports.

Most take ``(spark, data_dir)``, where ``data_dir`` holds one ``<name>.parquet`` per table. A module
ending in ``_sql`` holds the DuckDB reference queries that the tests compare the matching Spark jobs against.
"""
