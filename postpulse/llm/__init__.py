"""Operators that clean, deduplicate and encode text corpora for language-model training."""
