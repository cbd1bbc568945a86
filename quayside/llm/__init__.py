"""Operators that turn a web corpus into training data.

They take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless otherwise documented:

- Null text is treated as empty, and long texts are never truncated.
- Every row gets a result, including duplicates and rows with a null ID. Empty input produces empty output.
- Other columns are ignored, regardless of name. Filter functions return the retained documents unchanged.
"""
