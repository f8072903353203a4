"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of any size; ``reports`` applies
them to a folder of corpus tables.
"""
