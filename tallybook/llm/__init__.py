"""Text corpus preprocessing for language model training.

The operators read a *documents* table with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

* Other columns are ignored, regardless of their names.
* Null text is treated as an empty string, and text is never truncated.
* Every input row gets a result, including duplicate rows and rows with null or non-unique IDs.
  Row-level decisions include a ``text_hash`` to distinguish different texts with the same ID.
* Empty input produces an empty result.
"""
