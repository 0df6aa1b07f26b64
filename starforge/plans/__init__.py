"""Complete jobs and reports. Each public query is a function of
``(spark, tables_dir)`` returning a lazy DataFrame; ``tables_dir`` holds the
staged feeds and the existing warehouse as ``<name>.parquet``."""
