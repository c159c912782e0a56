"""Ready-to-run jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that read the snapshot or history, or that write output, also take `store_dir`. Without it,
they read the input tables directly and write to scratch space that lasts for the lifetime of the
Spark application. Each job module has a matching `*_sql` module of DuckDB reference queries,
which the tests compare the job results against.
"""
