"""Operators that prepare a text corpus for training language models.

``jobs`` runs each operator on a directory of tables. Nothing else in the library depends on them.
"""
