"""Operators that turn a raw text corpus into training data for language models.

Each operator takes any DataFrame and the names of the columns to use. Added columns overwrite
input columns of the same name; all other columns pass through, regardless of name.
Intermediate tables are written to `spark.checkpoint.dir`, so executor loss recomputes at most one step.
"""
