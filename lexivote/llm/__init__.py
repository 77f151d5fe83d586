"""Operators that prepare a corpus for training a language model.

All operators follow these conventions, in addition to those in their own docstrings:

- A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable.
- Texts are never truncated. Task memory scales with the longest single text, not the batch size.
- Operators that add columns preserve the input columns, but overwrite any that have the same name
  as an output column. No other column names are reserved.
- Empty input produces an empty result with the usual schema.
"""
