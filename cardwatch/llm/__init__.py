"""Operators that turn a large document corpus into language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables of a data folder. Nothing outside this package imports it.
"""
