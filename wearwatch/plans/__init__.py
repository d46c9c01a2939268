"""Named queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to
a new directory in the session's shared storage. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
