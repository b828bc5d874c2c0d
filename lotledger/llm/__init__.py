"""Corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` (string). Other columns may have
any name; they are ignored unless an operator documents that it returns them. Null text is treated
as an empty string, text is never truncated on read, and empty input produces an empty result.

Nothing else in the library depends on this package.
"""
