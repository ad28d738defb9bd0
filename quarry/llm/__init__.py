"""Operators for preparing language-model training data: archives, deduplication, filters, tokens."""
