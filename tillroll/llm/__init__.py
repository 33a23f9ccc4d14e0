"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames with the columns of a document
table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) or of a table of
web pages (``page_id``, ``url``, ``html``); ``queries`` applies them to whole
tables with production parameters.
"""
