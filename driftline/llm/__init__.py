"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and a null ID is treated as a regular ID.
- Per-document results preserve duplicate input rows. Empty input produces an empty result.
- Other input columns are either ignored or passed through unchanged, regardless of their names.
"""
