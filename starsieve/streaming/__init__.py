"""Structured Streaming versions of the unification, scoring and monitoring jobs."""
