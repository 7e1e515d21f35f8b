"""Prepare a text corpus for training: score, deduplicate, decontaminate, mix and shard it.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- The result has one row per input row, with the input columns plus the operator's result columns.
  An input column with the same name as a result column is overwritten; no other name can collide.
- A document is identified by the pair of ``doc_id`` and ``text``. Duplicate rows count as one
  document and get the same result. Rows that share only the id are different documents.
- Null text is treated as an empty string, text is never truncated, and empty input produces an
  empty result.
"""
