"""Operators that prepare text collections for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors) and,
at its end, the job that applies it to a folder of tables.
"""
