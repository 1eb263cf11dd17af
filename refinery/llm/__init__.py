"""Operators that turn a cleaned corpus into language-model training data.

Each module holds one operator: a general DataFrame-to-DataFrame interface, and a
thin job over the ``documents`` (or ``pages``) table of a folder.
"""
