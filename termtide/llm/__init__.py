"""Operators that prepare text for training language models.

Document operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Null text is treated as empty. Unless documented otherwise, each input row produces one output row,
including duplicate rows and rows with a null id, and empty input produces an empty result.
"""
