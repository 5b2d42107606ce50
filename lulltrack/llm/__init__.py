"""Training corpus preparation: filtering, deduplication, mixing, packing and search.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text`` column.
Unless documented otherwise, they follow these conventions:

- Each input row produces one output row. Other columns pass through, except that an output column
  overwrites an input column with the same name.
- Null text is treated as an empty string, and empty input produces empty output.
- Texts are processed whole regardless of length, so each text must fit in a task's memory.
- Null ``doc_id`` values sort last.
- Rows with the same ``doc_id`` and ``text`` are duplicates and get the same result. Rows that share
  only a ``doc_id`` each get the result for their own text.
"""
