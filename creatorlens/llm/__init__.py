"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to the ``documents`` table of a folder.
Nothing outside this package imports it.
"""
