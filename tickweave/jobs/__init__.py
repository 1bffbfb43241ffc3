"""Built-in jobs that run on a directory of input tables.

Each job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write data also
take an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules hold equivalent DuckDB reference queries, and the tests compare the results.
"""
