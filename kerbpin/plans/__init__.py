"""Batch jobs that read tables, apply operators, write outputs and reports, and return the result.

Every job takes ``(spark, input_dir)``. Jobs that write tables also take ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Where a job can be expressed in SQL, an adjacent
``.sql`` file holds the equivalent DuckDB query, and the tests compare the two results.
"""
