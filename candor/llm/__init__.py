"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with `doc_id` and `text` columns and handles edge cases the same way:

- Null text is treated as an empty string. Rows with a null `doc_id` are dropped, as they cannot be referenced.
- Texts are never truncated, regardless of length.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows. Nothing outside this package imports it.
"""
