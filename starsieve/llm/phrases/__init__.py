"""Frequent phrase and collocation mining for text corpora."""
