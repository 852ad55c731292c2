"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface and the query that applies it to whole
tables. Nothing else in the library imports this package.
"""
