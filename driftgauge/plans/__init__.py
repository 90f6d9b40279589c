"""Predefined reports and jobs over a directory of landing tables.

Each plan takes `(spark, data_dir)` and returns a DataFrame. Plans that write output also accept
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The files in `sql` are
independent DuckDB reference queries for the plans with exact results.
"""
