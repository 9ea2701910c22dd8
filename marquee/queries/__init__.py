"""Predefined reports over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Reports that depend on a job run it against a new scratch store and read the result from there, so the
input directory is never modified. The ``*_sql`` modules define equivalent queries in plain DuckDB SQL.
"""
