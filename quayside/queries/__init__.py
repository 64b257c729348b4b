"""Predefined queries that run the jobs on a directory of input tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet`` per input
table, and returns a DataFrame. Any output is written to a new directory under the session's
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
