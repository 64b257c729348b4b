"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenizing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Every row is a document. IDs may be null or duplicated; duplicate rows produce duplicate results.
- Null text is treated as empty. Text is always processed in full, regardless of length.
- Empty input produces empty output.
- Extra columns never affect the result. Any that share a name with an output column are replaced.

Nothing else in the library imports this package.
"""
