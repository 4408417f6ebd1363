"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame and
one thin job over the tables of a data folder. Nothing outside this package
imports it.
"""
