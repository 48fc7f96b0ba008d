"""Operators that turn raw text tables into training data for language models.

Every operator takes and returns DataFrames and keeps its own general interface; the function
named after a report takes ``(spark, data_dir)`` and applies the operator to a whole table.
"""
