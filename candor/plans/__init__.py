"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data also take `work_dir`. Rerunning with the same `work_dir` resumes or supersedes
the previous run. If it is omitted, the job uses a new directory under `spark.checkpoint.dir`.

Each `*_sql` module contains DuckDB reference queries that the tests use to verify the corresponding jobs.
"""
