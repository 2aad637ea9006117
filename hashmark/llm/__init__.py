"""Prepare a text corpus for training a language model: score, filter, deduplicate, redact, tokenize and pack.

Each operator is a module whose functions take and return DataFrames. ``queries`` applies them to stored tables.
Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, and text is never truncated.
- A function named ``with_...`` returns one row per input row, including duplicates and rows with null ids. It
  preserves all input columns, except that an added column replaces an existing one of the same name.
- Empty input produces an empty result with the usual schema.
"""
