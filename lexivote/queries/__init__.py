"""Built-in queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be
expressed in SQL, a ``*_SQL`` constant next to the function holds a brute-force DuckDB reference
query, and the tests compare the two.
"""
