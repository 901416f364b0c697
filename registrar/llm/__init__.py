"""Preparing text corpora for language-model training, as Spark jobs over DataFrames.

Nothing else in the library imports this subpackage. Each module holds one
operation; ``jobs`` applies them to a folder of stored tables.
"""
