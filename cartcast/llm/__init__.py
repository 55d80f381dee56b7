"""Prepare web pages and documents as LLM training data. The rest of the library does not depend on this package.

All operators follow these conventions:

- Text is never truncated, regardless of length. Null text is treated as an empty string unless documented otherwise.
- `with_...` functions preserve all input rows, including duplicates, and all input columns. An input column with the
  same name as an output column is overwritten; no other column names collide.
- Empty input produces an empty result with the usual schema.
- Results do not depend on input order or partitioning, so a retried task produces the same rows.
"""
