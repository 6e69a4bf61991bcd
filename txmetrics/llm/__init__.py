"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with a `text` column and, where documented, a unique,
non-null integer `doc_id`. Null text is treated as empty. Other columns pass through unchanged,
unless they share a name with an output column, in which case they are overwritten.
"""
