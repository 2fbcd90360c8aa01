"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one insurer's files and tables as Parquet; see :mod:`ratebook.queries.dataset`. Where a result
can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds the equivalent DuckDB query, and
the tests compare the two.
"""
