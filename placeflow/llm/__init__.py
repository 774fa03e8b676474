"""Operators that prepare a text corpus for training language models.

They read the columns `doc_id` and `text`, and share these rules unless a docstring says otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Rows with a null id cannot be referenced, so they are excluded from all results.
- Duplicate rows are processed like the first occurrence, and each produces its own output row.
- Other columns are never read, so their names and null values have no effect.
- Empty input produces an empty result with the usual schema.
"""
