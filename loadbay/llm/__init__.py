"""Operators that prepare a corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is always processed in full, regardless of length.
- Rows with a null ``doc_id`` are dropped.
- Duplicate rows are treated as separate documents.
- Other columns are ignored regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
