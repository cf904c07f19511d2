"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Every operator processes the full
text, treats null text as empty, and selects only the columns it needs to avoid name collisions.
Empty input produces empty output. The rest of the library does not depend on this package.
"""
