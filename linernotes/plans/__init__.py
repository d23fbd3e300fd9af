"""Predefined analyses over a directory of review tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that persist data
also take a ``folder``. When rerun with the same folder, they resume from its contents, or refuse to
overwrite it if it contains plain text files. If it is omitted, they use a new scratch directory.

Each topic has a companion ``*_sql`` module with reference queries in plain DuckDB SQL, which the
tests compare against.
"""
