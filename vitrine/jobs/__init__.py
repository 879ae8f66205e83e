"""Predefined jobs that run on a directory of the museum's raw tables.

Every job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output
also accept an `output_dir`, which defaults to a session-scoped temporary directory.
Each module has a companion `_sql` module with equivalent SQL queries for the tests.
"""
