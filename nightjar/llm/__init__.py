"""Preparing text for training language models: filtering, deduplication,
sanitising, scoring and packing of documents, pages and conversations."""
