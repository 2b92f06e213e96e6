"""Preparing text corpora for language-model training, as Spark jobs over a documents table.

Operators that give rows a number of their own read their input more than once and rely on getting the same
rows in the same order. Tables of files do; checkpoint anything that comes out of a shuffle first.
"""
