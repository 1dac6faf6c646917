"""Preparation of text corpora for language-model training.

Operators take DataFrames of documents (``doc_id, text, source, ...``) or web
pages (``page_id, url, html``) and run as Spark jobs.  ``queries`` has one
runnable job per operator over a folder of stored tables.
"""
