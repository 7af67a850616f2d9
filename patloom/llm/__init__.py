"""Operators that prepare a corpus of documents for training language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

* Null text is treated as an empty string. Text is never truncated.
* Every input row is processed, even if its ``doc_id`` is null or duplicated. Empty input gives an empty result.
* Other columns are ignored, whatever their names. Functions that filter or repeat rows pass them through unchanged.
"""
