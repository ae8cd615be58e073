"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator or a component of one, and ``jobs`` applies them to the tables in
a directory. Operators read only the columns they reference, so extra columns do not affect them.
Nothing else in the library depends on this package.
"""
