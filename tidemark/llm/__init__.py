"""Preparing text for language-model training: cleaning, deduplicating, screening and mixing a corpus."""
