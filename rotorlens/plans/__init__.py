"""Jobs and queries.

Functions ending in `_job` take their input and output paths. Functions with the signature
`(spark, data_dir)` run one query against the tables in a data directory and write any
output to a new directory under `spark.checkpoint.dir`. The `*_sql` modules provide
equivalent DuckDB queries for independently validating the results.
"""
