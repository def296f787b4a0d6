"""Preparing text corpora for language-model training: cleaning, duplicate
search, tokenizing, scoring and archive output."""
