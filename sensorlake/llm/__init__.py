"""Operators that prepare text for language-model training, on Spark DataFrames.

Each module holds one operator: it takes a DataFrame of documents, vectors or
conversation turns and returns a DataFrame. Nothing else in the library
imports this package.
"""
