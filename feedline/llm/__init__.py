"""Preparing text corpora for language-model training.

Tables follow the corpus layout: ``documents`` (doc_id, text, ...), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, ...).  ``jobs`` holds one function per job; the other modules hold
the operators, which take DataFrames and column names.
"""
