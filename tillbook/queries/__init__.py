"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables. Queries that load tables write to a new warehouse under
``spark.checkpoint.dir`` and read their result back from it. A ``.sql`` file next to a query holds
the equivalent DuckDB query, and the tests check that the two results match.
"""
