"""Preparation of language-model training text: deduplication, filtering, scrubbing, tokens, packing."""
