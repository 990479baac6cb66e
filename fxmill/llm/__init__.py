"""Text corpus preparation for language-model training: deduplication, filtering, mixing, tokenization and archiving.

Documents are rows with ``doc_id`` and ``text``. Operators ignore other columns or pass them through. An output
column overwrites any input column with the same name.
"""
