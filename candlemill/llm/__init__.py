"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- They read only the columns they specify, so additional columns may have any name.
- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.

Each operator's docstring describes how it handles null ids, ties and duplicate rows.
"""
