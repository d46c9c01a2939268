"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as empty.
- Every input row gets a result, even if its id is null or duplicated. Rows with equal id and text get equal results.
- Operators that compute metrics return ``doc_id`` and the metric columns. Those that filter or rewrite preserve
  the input columns. Extra input columns never affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
