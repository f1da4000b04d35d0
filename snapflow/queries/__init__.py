"""Entry points for all jobs and reports. Each takes a Spark session and an input directory and returns its result.

Queries that write take an ``output_dir`` and resume from its contents. It defaults to a new directory under
``spark.checkpoint.dir``. Time-dependent queries default to fixed timestamps so that runs are reproducible.
"""
