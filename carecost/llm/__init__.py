"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the thin query that applies
it to a folder's tables. Nothing else in the library depends on this subpackage.
"""
