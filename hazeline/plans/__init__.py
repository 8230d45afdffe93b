"""Named queries over a directory of Parquet tables. Each takes a SparkSession and the directory path.

The queries wire together sources, operators and jobs with default parameters. The input directory is never
modified; jobs that write output get a new path under `spark.checkpoint.dir`. Each query module has a matching
`_sql` module with equivalent DuckDB SQL, which the tests use as an independent reference.
"""
