"""Named jobs.  Each takes ``(spark, root)``, reads whole tables from the
Parquet folder ``root`` and returns the job's result as a DataFrame.  SQL
constants beside a job state the same result for an independent engine and
are used by the tests."""
