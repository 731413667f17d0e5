"""Corpus preparation for LLM training: scanning, filtering, deduplication and tokenization.

The operators take a DataFrame of documents with at least ``doc_id`` and ``text`` columns. The rest
of the library does not depend on this package.
"""
