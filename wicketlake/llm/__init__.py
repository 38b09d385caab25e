"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and share these rules:

* Null text is treated as an empty string. Texts of any length are processed without truncation.
* ``doc_id`` may be null or duplicated. Unless an operator drops documents, every input row produces
  one output row, and empty input produces an empty result.
* Other columns pass through, but are overwritten if an output column has the same name.
"""
