"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take
an ``output_dir``, which defaults to a new directory under the cluster's shared directory. A sibling
``<module>_sql`` module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
