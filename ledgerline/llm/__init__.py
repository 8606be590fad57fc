"""Preparing text corpora for training language models.

Each module is one operator on DataFrames; ``queries`` applies them to a
folder of corpus tables.
"""
