"""Prepare text corpora for language model training: filtering, deduplication, scoring and mixing.

Operators read the ``doc_id`` and ``text`` columns and follow these conventions:

- A document is identified by its ``doc_id`` and text together. A null id is a valid id, and the same id with
  two different texts counts as two documents.
- Null text is treated as an empty string, and texts are always processed in full.
- Other columns are never read, regardless of their names. Operators that return input rows preserve them.

Nothing else in wickwork imports this package.
"""
