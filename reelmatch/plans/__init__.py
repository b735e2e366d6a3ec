"""End-to-end queries and jobs. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables. Jobs that write also accept an `output_dir`, which defaults to
a new directory under `spark.checkpoint.dir`. The `*_sql` modules provide DuckDB reference queries
that the tests compare the results against.
"""
