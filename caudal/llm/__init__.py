"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (an integer id and a text) and
returns a DataFrame. Nothing else in the library imports this package.
"""
