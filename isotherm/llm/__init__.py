"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with a bigint ``doc_id`` and a string ``text``. All of them follow
this contract, in addition to what their own docstrings specify:

- Null text is treated as empty. Text is never truncated.
- Ids may be null or duplicated. Each input row gets its own result row.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that return documents
  pass them through unchanged, unless their names collide with a column that the operator adds.
"""
