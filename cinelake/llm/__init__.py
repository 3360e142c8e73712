"""Preparation of text corpora for training language models.

Each module holds one operation on DataFrames of documents (an id and a text)
or vectors; ``jobs`` applies them to the tables of a data folder.
"""
