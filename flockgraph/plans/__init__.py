"""End-to-end queries over a folder of tables.

Each public function takes ``(spark, tables_dir)`` plus keyword parameters
with sensible defaults, reads what it needs from ``tables_dir`` and returns a
lazy DataFrame (jobs that must write files do so before returning).  Where a
result can be stated in plain SQL, a ``*_SQL`` constant beside the function
gives it for DuckDB over the same tables (registered as views under their
table names); the test suite compares the two.
"""
