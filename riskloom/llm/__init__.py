"""Preparation of language-model training data: cleaning, dedup, packing and web archives.

Every module works on plain DataFrames: `documents` (doc_id, text, ...) or
`pages` (page_id, url, html).  A null text counts as an empty one.
"""
