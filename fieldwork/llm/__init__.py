"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, where the
operator answers a whole-table question by itself, a job of the form
``job(spark, root) -> DataFrame`` over the tables under ``root``.

Every operator takes a DataFrame with any columns, whatever their names, and
defines its result for null ids and texts, empty and very long texts, repeated
rows and empty tables; the docstrings say what that result is.
"""
