"""Preparation of language-model training text: scanning, extraction, deduplication, filtering, mixing, encoding."""
