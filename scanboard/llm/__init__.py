"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
with its parameters, and a query function ``(spark, sf_dir)`` that applies
it to a whole stored table.
"""
