"""Ready-to-run queries: each takes a SparkSession and a data directory and returns a DataFrame.

A data directory contains one `<table>.parquet` per table. Plans write any output tables to
`output_dir`, or to a new directory under `spark.checkpoint.dir` if none is given. Each module has a
matching `*_sql` module that computes the same results in DuckDB SQL, as an independent check.
"""
