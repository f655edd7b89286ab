"""Text corpus preprocessing for language model training: filtering, deduplication, redaction, tokenization and search.

Operators take DataFrames and read only their documented columns, usually an integer ``doc_id`` and ``text``.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
