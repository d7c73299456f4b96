"""Corpus preparation for language-model training: scoring, dedup, filters, search and tokenisation."""
