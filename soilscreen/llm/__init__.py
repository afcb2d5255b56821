"""Preparing text corpora for language-model training: counting, cleaning, deduplicating, scoring."""
