"""Predefined queries over a directory of tables. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

Queries run the library's jobs end to end and write their output to scratch space. Where the result can be
expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""
