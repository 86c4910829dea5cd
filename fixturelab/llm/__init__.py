"""Corpus operators for language-model training data: deduplication, language, tokens, archives, shards."""
