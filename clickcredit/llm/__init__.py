"""Operators that prepare text, pages and embeddings as language-model training data.

Each module holds one operator with its own DataFrame interface, and the
``(spark, folder)`` queries that apply it to whole stored tables. Nothing else
in the library imports this package.
"""
