"""Operators that prepare text corpora and web pages for training language models.

They take DataFrames with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``. Null text
is treated as an empty string. Other columns may have any name: reports ignore them, and filters
pass them through. Text is never truncated, so a task's memory usage scales with its longest text.
"""
