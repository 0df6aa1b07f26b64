"""Operators for preparing text corpora for language-model training.

Each module holds one operator (a DataFrame in, a DataFrame out) and the
report that applies it to the tables of one folder. ``words``, ``sketches``
and ``components`` are helpers they share. Nothing outside this package
imports it.
"""
