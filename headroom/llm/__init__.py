"""Operators that prepare a text corpus for training language models.

All operators follow these conventions; see each docstring for operator-specific behavior.

- Texts are never truncated. Null is treated as an empty string, and invalid UTF-8 as U+FFFD.
- An operator that computes per-text results returns one row per input row, including duplicate
  rows and null ids. Empty input produces empty output.
- It returns the ``keep`` columns followed by its result columns. A result column replaces a ``keep``
  column of the same name. All other columns are ignored, regardless of name.
"""
