"""Operators that clean, deduplicate and tokenize text corpora for model training."""
