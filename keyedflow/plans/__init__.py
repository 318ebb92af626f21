"""Ready-made jobs over the landed tables.

Each job is a function ``(spark, folder)`` that reads the Parquet tables in
``folder`` and returns its result as a DataFrame.  Jobs that write (sinks,
streams) do so under the session's checkpoint folder and return what they
wrote, read back.  Beside a job, a ``*_SQL`` constant states the same result
as DuckDB SQL over the same tables, used to test the job.
"""
