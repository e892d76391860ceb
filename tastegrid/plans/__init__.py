"""Built-in jobs. Each is a function that takes a SparkSession and the input table directory.

Jobs that write output accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A constant named `<JOB>_SQL` holds the DuckDB reference query that the
tests compare the job's result against.
"""
