"""Preparation of text corpora for language-model training.

Operators here take and return DataFrames of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), web pages or embeddings. Nothing else in the
library imports this subpackage.
"""
