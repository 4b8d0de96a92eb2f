"""Operators that prepare text corpora: deduplication, filtering, scoring and tokenization."""
