"""Entry points for all jobs and reports, each with the signature `(spark, data_dir)`.

`data_dir` contains the tables defined in `sources.datasets`. Jobs that write tables get a new
warehouse on shared storage, which lasts for the lifetime of the application.

Where `some_query` can be expressed in SQL, `SOME_QUERY_SQL` is its DuckDB reference implementation.
The SQL favors readability over scalability, and the tests compare the two results.
"""
