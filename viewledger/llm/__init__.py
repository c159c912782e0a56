"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with a `text` column and, where rows need an identifier,
an integer `doc_id`. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated.
- Every input row produces a result: duplicates are preserved and empty input gives empty output.
- Result columns replace input columns of the same name. Other columns pass through unchanged.
"""
