"""Operators for preparing language-model training text: deduplication, filtering, encoding, archives."""
