"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own columns, and a thin query function ``(spark, tables)`` that runs
it over a whole table and returns a compact report of the outcome.
"""
