"""Operators that prepare text corpora for training language models.

Documents are DataFrames with the columns `doc_id` and `text`. Unless an operator documents otherwise:

- Null text is treated as empty, text is never truncated on read, and empty input produces an empty result.
- Extra columns may have any name. Operators that return documents pass them through; reports drop them.
- Rows that share a `doc_id` are treated as one document, using their lexicographically greatest text.
- Rows with a null `doc_id` are excluded from reports, and filters and rewrites pass them through unchanged.
- Deduplication is deterministic: `doc_id` decides which duplicate is kept, never row order or partitioning.
"""
