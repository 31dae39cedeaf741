"""Batch job entry points that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs whose
result depends on business rules take ``rules``.

Jobs only handle I/O and orchestration; transformation logic lives in the other packages.
"""
