"""Operators for preparing language-model training data.

Each module holds one operator with its own interface over any DataFrame,
and a thin job that applies it to the standard tables of a data folder.
Nothing else in the library imports this package.
"""
