"""Text preprocessing for language model training: filtering, deduplication, redaction, formatting and mixing.

Operators take DataFrames, most of them with the columns `doc_id` and `text`. Nothing else in the library
depends on this subpackage.
"""
