"""Operators that prepare a text corpus for training language models.

This subpackage is standalone: it uses the library's shared helpers, and no other module imports it.
``README.md`` in this directory describes the operators, and ``queries`` applies each to a data directory.
"""
