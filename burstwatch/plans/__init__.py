"""End-to-end jobs that read tables from a data directory, apply operators and return a result.

Every job is a function of ``(spark, data_dir)``. Keyword arguments set the rule's ``limits`` and
any job-specific parameters. Jobs that write tables accept an ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``. Input tables are never modified.

If a job's result with default parameters can be expressed in SQL, a DuckDB reference query with
the same name is stored next to the job. The tests compare the two results.
"""
