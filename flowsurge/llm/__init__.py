"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- Texts are never truncated, and empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. An operator that adds a column
  overwrites any input column with the same name.
"""
