"""Operators for preparing text corpora: tokenizing, filtering, de-duplicating
and formatting documents for language-model training."""
