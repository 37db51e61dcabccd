"""Operators for preparing text corpora: scoring, deduplication, cleaning, tokens and archives."""
