"""Preparing text corpora for language-model training: scanning, cleaning, deduplicating and mixing documents."""
