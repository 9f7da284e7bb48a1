"""Unify transit catalogs, train planet classifiers on them and score new signals with Spark."""

__version__ = "0.1.0"
