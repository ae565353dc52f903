"""Text preprocessing for language model training: filtering, deduplication, encoding and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`.
"""
