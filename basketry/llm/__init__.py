"""Operators that clean, describe and encode text corpora for model training."""
