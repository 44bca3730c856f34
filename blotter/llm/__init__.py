"""Preparing text corpora for language-model training: quality, dedup, mixing, privacy, tokens, search and shards."""
