"""Operators that turn raw text collections into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies them to
the ``documents`` and ``pages`` tables of a data folder.
"""
