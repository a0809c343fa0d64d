"""Preparation of text corpora for training language models.

Each module holds one operator: functions from DataFrames to DataFrames.
``corpus_queries`` applies them, with production settings, to the tables of a
folder (``documents``, ``pages``, ``embeddings``, ``labels``).
"""
