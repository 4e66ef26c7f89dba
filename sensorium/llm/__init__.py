"""Operators that prepare text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies them to
the tables of a folder. Nothing outside this package imports it.
"""
