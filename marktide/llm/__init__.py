"""Preparation of language-model training data: extraction, filtering, de-duplication, search and encoding."""
