"""Built-in jobs that run on a directory of input tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist
tables write them to a new folder under ``spark.checkpoint.dir``. Each job module has a companion
``_sql`` module with DuckDB reference queries, which the tests compare against the job results.
"""
