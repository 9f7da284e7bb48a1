"""Preprocessing, data-parallel tree ensembles, stacking and cross-validation."""
