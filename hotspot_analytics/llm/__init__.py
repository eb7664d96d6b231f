"""Preparing text for language-model training: cleaning, filtering, deduplicating, tokenising."""
