"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
