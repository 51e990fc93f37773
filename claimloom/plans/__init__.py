"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, loads the input tables and returns its result.

Jobs that write tables also take ``output_dir``. Each module has a companion ``<module>_sql`` with an equivalent
DuckDB SQL query, ``<JOB>_SQL``; the tests check that both produce the same results.
"""
