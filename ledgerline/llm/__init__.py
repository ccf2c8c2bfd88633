"""Preparing text, pages and vectors for language-model training.

Each module holds one operator over DataFrames.  ``jobs`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables of a folder.
"""
